SELECT ACCOUNT_ID, split, fold, model, p30, least(greatest(surv_60, 0), 1, p30) AS p60,
  least(greatest(surv_90, 0), 1, least(greatest(surv_60, 0), 1, p30)) AS p90
FROM (SELECT *, least(greatest(surv_30, 0), 1) AS p30 FROM model_predictions
      WHERE surv_30 IS NOT NULL AND surv_60 IS NOT NULL AND surv_90 IS NOT NULL)
