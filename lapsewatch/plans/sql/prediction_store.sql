SELECT w.*, CASE WHEN w.split = 'oof' THEN l.DURATION_DAYS END AS DURATION_DAYS, CASE WHEN w.split = 'oof' THEN l.EVENT_FLAG END AS EVENT_FLAG
FROM (
  SELECT ACCOUNT_ID, split, fold,
    max(risk) FILTER (WHERE model = 'cox') AS risk_cox, max(risk) FILTER (WHERE model = 'rf') AS risk_rf,
    max(risk) FILTER (WHERE model = 'aft') AS risk_aft, max(risk) FILTER (WHERE model = 'h30') AS risk_h30,
    max(risk) FILTER (WHERE model = 'h60') AS risk_h60, max(risk) FILTER (WHERE model = 'h90') AS risk_h90
  FROM model_predictions GROUP BY ACCOUNT_ID, split, fold) w
LEFT JOIN labels l ON l.ACCOUNT_ID = w.ACCOUNT_ID AND w.split = 'oof'
