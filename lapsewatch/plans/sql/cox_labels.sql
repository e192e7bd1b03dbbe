SELECT ACCOUNT_ID, CASE WHEN EVENT_FLAG = 1 THEN greatest(DURATION_DAYS, 0.00001) ELSE -greatest(DURATION_DAYS, 0.00001) END AS cox_label FROM labels
