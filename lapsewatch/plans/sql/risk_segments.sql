WITH once AS (
  SELECT ACCOUNT_ID FROM submitted_scores GROUP BY ACCOUNT_ID HAVING count(*) = 1
),
valid AS (
  SELECT s.* FROM submitted_scores s
  WHERE s.ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM once) AND s.ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM scoring_accounts)
    AND RISK_SCORE IS NOT NULL AND NOT isnan(RISK_SCORE)
    AND SURV_PROB_30D IS NOT NULL AND NOT isnan(SURV_PROB_30D)
    AND SURV_PROB_60D IS NOT NULL AND NOT isnan(SURV_PROB_60D)
    AND SURV_PROB_90D IS NOT NULL AND NOT isnan(SURV_PROB_90D)
    AND RISK_SCORE >= 0 AND SURV_PROB_30D BETWEEN 0 AND 1 AND SURV_PROB_60D BETWEEN 0 AND 1 AND SURV_PROB_90D BETWEEN 0 AND 1
    AND SURV_PROB_30D >= SURV_PROB_60D AND SURV_PROB_60D >= SURV_PROB_90D
),
seg AS (
  SELECT ACCOUNT_ID,
         CASE WHEN RISK_SCORE >= 0.8 AND SURV_PROB_30D < 0.9 THEN 'urgent'
              WHEN SURV_PROB_60D < 0.9 OR SURV_PROB_90D < 0.8 THEN 'medium' ELSE 'low' END AS segment
  FROM valid
)
SELECT ACCOUNT_ID, segment,
       CASE segment WHEN 'urgent' THEN 'immediate retention offer' WHEN 'medium' THEN 'targeted engagement'
            ELSE 'standard communication' END AS action
FROM seg
