WITH ol AS (SELECT p.*, l.DURATION_DAYS, l.EVENT_FLAG FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) WHERE p.split = 'oof'),
br AS (
  SELECT model, horizon, count(*) AS n, avg(power(y - s, 2)) AS brier FROM (
    SELECT model, 30 AS horizon, CAST(DURATION_DAYS > 30 AS DOUBLE) AS y, surv_30 AS s FROM ol
    UNION ALL SELECT model, 60, CAST(DURATION_DAYS > 60 AS DOUBLE), surv_60 FROM ol
    UNION ALL SELECT model, 90, CAST(DURATION_DAYS > 90 AS DOUBLE), surv_90 FROM ol
  ) WHERE s IS NOT NULL GROUP BY model, horizon)
SELECT model, CAST(horizon AS INTEGER) AS horizon, n, brier FROM br
