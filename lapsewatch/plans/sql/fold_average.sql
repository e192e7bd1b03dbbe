SELECT ACCOUNT_ID, model, avg(risk) AS risk, avg(surv_30) AS surv_30, avg(surv_60) AS surv_60, avg(surv_90) AS surv_90, count(*) AS n_folds
FROM model_predictions WHERE split = 'test' GROUP BY ACCOUNT_ID, model
