WITH v AS (
  SELECT 'RISK_SCORE' AS column_name, RISK_SCORE AS x FROM submitted_scores
  UNION ALL SELECT 'SURV_PROB_30D', SURV_PROB_30D FROM submitted_scores
  UNION ALL SELECT 'SURV_PROB_60D', SURV_PROB_60D FROM submitted_scores
  UNION ALL SELECT 'SURV_PROB_90D', SURV_PROB_90D FROM submitted_scores
)
SELECT column_name, count(*) AS n, min(x) AS "min", max(x) AS "max", avg(x) AS mean, stddev_samp(x) AS std,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM v WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY column_name
