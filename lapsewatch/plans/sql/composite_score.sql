WITH ol AS (SELECT p.*, l.DURATION_DAYS, l.EVENT_FLAG FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) WHERE p.split = 'oof'),
br AS (
  SELECT model, horizon, count(*) AS n, avg(power(y - s, 2)) AS brier FROM (
    SELECT model, 30 AS horizon, CAST(DURATION_DAYS > 30 AS DOUBLE) AS y, surv_30 AS s FROM ol
    UNION ALL SELECT model, 60, CAST(DURATION_DAYS > 60 AS DOUBLE), surv_60 FROM ol
    UNION ALL SELECT model, 90, CAST(DURATION_DAYS > 90 AS DOUBLE), surv_90 FROM ol
  ) WHERE s IS NOT NULL GROUP BY model, horizon),
ibs AS (SELECT model, avg(brier) AS ibs FROM br WHERE model IN ('cox', 'rf', 'aft') GROUP BY model HAVING count(*) = 3),
ci AS (SELECT a.model, count(*) AS comparable,
  count(*) FILTER (WHERE a.risk > b.risk) AS concordant, count(*) FILTER (WHERE a.risk = b.risk) AS tied,
  (count(*) FILTER (WHERE a.risk > b.risk) + 0.5 * count(*) FILTER (WHERE a.risk = b.risk)) / count(*) AS c_index
FROM ol a JOIN ol b ON a.model = b.model AND a.EVENT_FLAG = 1
  AND (a.DURATION_DAYS < b.DURATION_DAYS OR (a.DURATION_DAYS = b.DURATION_DAYS AND b.EVENT_FLAG = 0))
GROUP BY a.model)
SELECT model, ci.c_index, ibs.ibs,
  40 * greatest(0, (ci.c_index - 0.5) / 0.5) + 30 * greatest(0, (0.05 - ibs.ibs) / 0.05) AS score
FROM ci JOIN ibs USING (model)
