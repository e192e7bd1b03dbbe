WITH sw AS (
  SELECT ACCOUNT_ID,
    max(surv_30) FILTER (WHERE model = 'cox') AS s_cox_30,
    max(surv_30) FILTER (WHERE model = 'rf') AS s_rf_30,
    max(surv_30) FILTER (WHERE model = 'aft') AS s_aft_30,
    max(surv_30) FILTER (WHERE model = 'h30') AS s_clf_30,
    max(surv_60) FILTER (WHERE model = 'cox') AS s_cox_60,
    max(surv_60) FILTER (WHERE model = 'rf') AS s_rf_60,
    max(surv_60) FILTER (WHERE model = 'aft') AS s_aft_60,
    max(surv_60) FILTER (WHERE model = 'h60') AS s_clf_60,
    max(surv_90) FILTER (WHERE model = 'cox') AS s_cox_90,
    max(surv_90) FILTER (WHERE model = 'rf') AS s_rf_90,
    max(surv_90) FILTER (WHERE model = 'aft') AS s_aft_90,
    max(surv_90) FILTER (WHERE model = 'h90') AS s_clf_90
  FROM model_predictions WHERE split = 'oof' GROUP BY ACCOUNT_ID)
SELECT ACCOUNT_ID, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1) AS p30, least(greatest((0.25 * s_cox_60 + 0.25 * s_rf_60 + 0.25 * s_aft_60 + 0.25 * s_clf_60), 0), 1, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1)) AS p60, least(greatest((0.25 * s_cox_90 + 0.25 * s_rf_90 + 0.25 * s_aft_90 + 0.25 * s_clf_90), 0), 1, least(greatest((0.25 * s_cox_60 + 0.25 * s_rf_60 + 0.25 * s_aft_60 + 0.25 * s_clf_60), 0), 1, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1))) AS p90
FROM sw WHERE s_cox_30 IS NOT NULL AND s_rf_30 IS NOT NULL AND s_aft_30 IS NOT NULL AND s_clf_30 IS NOT NULL AND s_cox_60 IS NOT NULL AND s_rf_60 IS NOT NULL AND s_aft_60 IS NOT NULL AND s_clf_60 IS NOT NULL AND s_cox_90 IS NOT NULL AND s_rf_90 IS NOT NULL AND s_aft_90 IS NOT NULL AND s_clf_90 IS NOT NULL
