WITH ol AS (SELECT p.*, l.DURATION_DAYS, l.EVENT_FLAG FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) WHERE p.split = 'oof'),
cox AS (
  SELECT a.model, sum(ln((SELECT sum(b.risk) FROM ol b WHERE b.model = a.model AND b.DURATION_DAYS >= a.DURATION_DAYS)) - ln(a.risk)) / count(*) AS loss
  FROM ol a WHERE a.model IN ('cox', 'rf') AND a.EVENT_FLAG = 1 GROUP BY a.model),
aft AS (
  SELECT model, avg(CASE WHEN EVENT_FLAG = 1 THEN (0.5 * z * z + 0.5 * ln(2 * pi()) + ln(1.2 * y)) ELSE -ln(1 - (CASE WHEN (z) >= 0 THEN 1 - (exp(-0.5 * (z) * (z)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs(z))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(z))) * 1.330274429)))))) ELSE (exp(-0.5 * (z) * (z)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs(z))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(z))) * 1.330274429)))))) END)) END) AS loss
  FROM (SELECT model, EVENT_FLAG, greatest(DURATION_DAYS, 0.00001) AS y, (ln(greatest(DURATION_DAYS, 0.00001)) + risk) / 1.2 AS z FROM ol WHERE model = 'aft')
  GROUP BY model),
clf AS (
  SELECT model, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss FROM (
    SELECT model, CAST(DURATION_DAYS > CAST(substr(model, 2) AS INTEGER) AS DOUBLE) AS y,
      least(greatest(CASE model WHEN 'h30' THEN surv_30 WHEN 'h60' THEN surv_60 ELSE surv_90 END, 1e-15), 1 - 1e-15) AS p
    FROM ol WHERE model IN ('h30', 'h60', 'h90')) GROUP BY model)
SELECT * FROM cox UNION ALL SELECT * FROM aft UNION ALL SELECT * FROM clf
