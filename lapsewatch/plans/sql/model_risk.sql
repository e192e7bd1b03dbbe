SELECT ACCOUNT_ID, split, fold, model,
  CASE model WHEN 'h30' THEN 1 - surv_30 WHEN 'h60' THEN 1 - surv_60 WHEN 'h90' THEN 1 - surv_90 ELSE risk END AS oriented_risk
FROM model_predictions
