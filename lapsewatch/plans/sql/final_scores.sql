WITH avg_t AS (
  SELECT ACCOUNT_ID, model, avg(risk) AS risk, avg(surv_30) AS surv_30, avg(surv_60) AS surv_60, avg(surv_90) AS surv_90
  FROM model_predictions WHERE split = 'test' AND ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM scoring_accounts) GROUP BY ACCOUNT_ID, model),
ranks AS (
  SELECT ACCOUNT_ID, model,
         (rank() OVER (PARTITION BY model ORDER BY risk) - 1 + (count(*) OVER (PARTITION BY model, risk) + 1) / 2.0)
           / count(*) OVER (PARTITION BY model) AS rank_risk
  FROM avg_t),
wide AS (
  SELECT ACCOUNT_ID,
    max(rank_risk) FILTER (WHERE model = 'cox') AS r_cox, max(rank_risk) FILTER (WHERE model = 'rf') AS r_rf,
    max(rank_risk) FILTER (WHERE model = 'aft') AS r_aft, max(rank_risk) FILTER (WHERE model = 'h30') AS r_h30,
    max(rank_risk) FILTER (WHERE model = 'h60') AS r_h60, max(rank_risk) FILTER (WHERE model = 'h90') AS r_h90
  FROM ranks GROUP BY ACCOUNT_ID),
b AS (
  SELECT ACCOUNT_ID, round(0.25 * r_cox + 0.2 * r_rf + 0.25 * r_aft + 0.1 * r_h30 + 0.1 * r_h60 + 0.1 * r_h90, 12) AS b FROM wide
  WHERE r_cox IS NOT NULL AND r_rf IS NOT NULL AND r_aft IS NOT NULL AND r_h30 IS NOT NULL AND r_h60 IS NOT NULL AND r_h90 IS NOT NULL),
rs AS (
  SELECT ACCOUNT_ID, (rank() OVER (ORDER BY b) - 1 + (count(*) OVER (PARTITION BY b) + 1) / 2.0) / count(*) OVER () AS RISK_SCORE FROM b),
sw AS (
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
  FROM avg_t GROUP BY ACCOUNT_ID),
sp AS (SELECT ACCOUNT_ID, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1) AS SURV_PROB_30D, least(greatest((0.25 * s_cox_60 + 0.25 * s_rf_60 + 0.25 * s_aft_60 + 0.25 * s_clf_60), 0), 1, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1)) AS SURV_PROB_60D, least(greatest((0.25 * s_cox_90 + 0.25 * s_rf_90 + 0.25 * s_aft_90 + 0.25 * s_clf_90), 0), 1, least(greatest((0.25 * s_cox_60 + 0.25 * s_rf_60 + 0.25 * s_aft_60 + 0.25 * s_clf_60), 0), 1, least(greatest((0.25 * s_cox_30 + 0.25 * s_rf_30 + 0.25 * s_aft_30 + 0.25 * s_clf_30), 0), 1))) AS SURV_PROB_90D FROM sw WHERE s_cox_30 IS NOT NULL AND s_rf_30 IS NOT NULL AND s_aft_30 IS NOT NULL AND s_clf_30 IS NOT NULL AND s_cox_60 IS NOT NULL AND s_rf_60 IS NOT NULL AND s_aft_60 IS NOT NULL AND s_clf_60 IS NOT NULL AND s_cox_90 IS NOT NULL AND s_rf_90 IS NOT NULL AND s_aft_90 IS NOT NULL AND s_clf_90 IS NOT NULL)
SELECT rs.ACCOUNT_ID, rs.RISK_SCORE, sp.SURV_PROB_30D, sp.SURV_PROB_60D, sp.SURV_PROB_90D FROM rs JOIN sp USING (ACCOUNT_ID)
