SELECT ACCOUNT_ID, greatest(DURATION_DAYS, 0.00001) AS y_lower,
  CASE WHEN EVENT_FLAG = 1 THEN greatest(DURATION_DAYS, 0.00001) ELSE CAST('inf' AS DOUBLE) END AS y_upper FROM labels
