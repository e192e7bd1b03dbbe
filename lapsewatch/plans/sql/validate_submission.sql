WITH f AS (SELECT * FROM submitted_scores),
checks AS (
  SELECT 1 AS ord, 'columns' AS "check",
         (SELECT CASE WHEN string_agg(column_name, ',' ORDER BY ordinal_position)
                      = 'ACCOUNT_ID,RISK_SCORE,SURV_PROB_30D,SURV_PROB_60D,SURV_PROB_90D' THEN 0 ELSE 1 END
          FROM information_schema.columns WHERE table_name = 'submitted_scores') AS violations
  UNION ALL SELECT 2, 'row_count', abs((SELECT count(*) FROM f) - (SELECT count(*) FROM scoring_accounts))
  UNION ALL SELECT 3, 'duplicate_ids', (SELECT count(*) - count(DISTINCT ACCOUNT_ID) FROM f)
  UNION ALL SELECT 4, 'unknown_ids',
    (SELECT count(DISTINCT ACCOUNT_ID) FROM f WHERE ACCOUNT_ID NOT IN (SELECT ACCOUNT_ID FROM scoring_accounts))
  UNION ALL SELECT 5, 'missing_ids',
    (SELECT count(*) FROM scoring_accounts WHERE ACCOUNT_ID NOT IN (SELECT ACCOUNT_ID FROM f))
  UNION ALL SELECT 6, 'missing_values',
    (SELECT count(*) FROM f WHERE ACCOUNT_ID IS NULL
       OR RISK_SCORE IS NULL OR isnan(RISK_SCORE)
       OR SURV_PROB_30D IS NULL OR isnan(SURV_PROB_30D)
       OR SURV_PROB_60D IS NULL OR isnan(SURV_PROB_60D)
       OR SURV_PROB_90D IS NULL OR isnan(SURV_PROB_90D))
  UNION ALL SELECT 7, 'negative_risk', (SELECT count(*) FROM f WHERE NOT isnan(RISK_SCORE) AND RISK_SCORE < 0)
  UNION ALL SELECT 8, 'prob_range',
    (SELECT count(*) FROM f WHERE (NOT isnan(SURV_PROB_30D) AND (SURV_PROB_30D < 0 OR SURV_PROB_30D > 1))
       OR (NOT isnan(SURV_PROB_60D) AND (SURV_PROB_60D < 0 OR SURV_PROB_60D > 1))
       OR (NOT isnan(SURV_PROB_90D) AND (SURV_PROB_90D < 0 OR SURV_PROB_90D > 1)))
  UNION ALL SELECT 9, 'monotone',
    (SELECT count(*) FROM f WHERE (NOT isnan(SURV_PROB_30D) AND NOT isnan(SURV_PROB_60D) AND SURV_PROB_30D < SURV_PROB_60D)
       OR (NOT isnan(SURV_PROB_60D) AND NOT isnan(SURV_PROB_90D) AND SURV_PROB_60D < SURV_PROB_90D))
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
