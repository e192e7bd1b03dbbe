WITH ranks AS (
  SELECT ACCOUNT_ID, model,
         (rank() OVER (PARTITION BY model ORDER BY risk) - 1 + (count(*) OVER (PARTITION BY model, risk) + 1) / 2.0)
           / count(*) OVER (PARTITION BY model) AS rank_risk
  FROM model_predictions WHERE split = 'oof')
SELECT ACCOUNT_ID, model, rank_risk FROM ranks
