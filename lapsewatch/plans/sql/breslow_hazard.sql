WITH base AS (
  SELECT p.model, k.fold, p.risk, l.DURATION_DAYS AS d, l.EVENT_FLAG AS e
  FROM model_predictions p JOIN labels l USING (ACCOUNT_ID)
  CROSS JOIN range(5) AS k(fold)
  WHERE p.split = 'oof' AND p.model IN ('cox', 'rf') AND p.fold <> k.fold),
caps AS (SELECT model, fold, quantile_cont(risk, 0.999) AS cap FROM base GROUP BY model, fold),
clipped AS (SELECT b.model, b.fold, b.d, b.e, least(greatest(b.risk, 0.00000001), c.cap) AS r FROM base b JOIN caps c USING (model, fold)),
times AS (SELECT model, fold, d AS u, sum(e) AS events FROM clipped GROUP BY model, fold, d HAVING sum(e) > 0),
sets AS (
  SELECT t.model, t.fold, t.u, t.events, (SELECT sum(c.r) FROM clipped c WHERE c.model = t.model AND c.fold = t.fold AND c.d >= t.u) AS risk_sum
  FROM times t),
curves AS (
  SELECT model, CAST(fold AS INTEGER) AS fold, u AS event_time, CAST(events AS BIGINT) AS events, risk_sum,
         sum(events / risk_sum) OVER (PARTITION BY model, fold ORDER BY u) AS cum_hazard
  FROM sets),
grid AS (SELECT m.model, CAST(k.fold AS INTEGER) AS fold FROM (VALUES ('cox'), ('rf')) m(model) CROSS JOIN range(5) AS k(fold)),
allc AS (
  SELECT * FROM curves
  UNION ALL
  SELECT g.model, g.fold, 0.0, 0, 0.0, 0.0 FROM grid g WHERE NOT EXISTS (SELECT 1 FROM curves c WHERE c.model = g.model AND c.fold = g.fold))
SELECT model, fold, event_time, events, risk_sum, cum_hazard FROM allc
