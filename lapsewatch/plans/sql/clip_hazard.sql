WITH caps AS (
  SELECT model, split, fold, quantile_cont(risk, 0.999) AS cap FROM model_predictions
  WHERE model IN ('cox', 'rf') GROUP BY model, split, fold)
SELECT p.ACCOUNT_ID, p.split, p.fold, p.model, c.cap, least(greatest(p.risk, 0.00000001), c.cap) AS clipped_risk
FROM model_predictions p JOIN caps c USING (model, split, fold)
