WITH ol AS (SELECT p.*, l.DURATION_DAYS, l.EVENT_FLAG FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) WHERE p.split = 'oof'),
fr AS (
  SELECT ACCOUNT_ID, fold, model,
         (rank() OVER (PARTITION BY fold, model ORDER BY risk) - 1 + (count(*) OVER (PARTITION BY fold, model, risk) + 1) / 2.0)
           / count(*) OVER (PARTITION BY fold, model) AS rk
  FROM ol),
fw AS (
  SELECT ACCOUNT_ID, fold,
    max(rk) FILTER (WHERE model = 'cox') AS r_cox, max(rk) FILTER (WHERE model = 'rf') AS r_rf,
    max(rk) FILTER (WHERE model = 'aft') AS r_aft, max(rk) FILTER (WHERE model = 'h30') AS r_h30,
    max(rk) FILTER (WHERE model = 'h60') AS r_h60, max(rk) FILTER (WHERE model = 'h90') AS r_h90
  FROM fr GROUP BY ACCOUNT_ID, fold),
fb AS (
  SELECT fw.ACCOUNT_ID, fw.fold, 0.25 * r_cox + 0.2 * r_rf + 0.25 * r_aft + 0.1 * r_h30 + 0.1 * r_h60 + 0.1 * r_h90 AS risk, l.DURATION_DAYS, l.EVENT_FLAG
  FROM fw JOIN labels l USING (ACCOUNT_ID)
  WHERE r_cox IS NOT NULL AND r_rf IS NOT NULL AND r_aft IS NOT NULL AND r_h30 IS NOT NULL AND r_h60 IS NOT NULL AND r_h90 IS NOT NULL),
pairs AS (
  SELECT a.fold, count(*) AS comparable, count(*) FILTER (WHERE a.risk > b.risk) AS conc, count(*) FILTER (WHERE a.risk = b.risk) AS tied
  FROM fb a JOIN fb b ON a.fold = b.fold AND a.EVENT_FLAG = 1
    AND (a.DURATION_DAYS < b.DURATION_DAYS OR (a.DURATION_DAYS = b.DURATION_DAYS AND b.EVENT_FLAG = 0))
  GROUP BY a.fold)
SELECT n.fold, n.n, (p.conc + 0.5 * p.tied) / p.comparable AS c_index
FROM (SELECT fold, count(*) AS n FROM fb GROUP BY fold) n LEFT JOIN pairs p USING (fold)
