SELECT ACCOUNT_ID, CAST(DURATION_DAYS > 30 AS INTEGER) AS y_30, CAST(DURATION_DAYS > 60 AS INTEGER) AS y_60, CAST(DURATION_DAYS > 90 AS INTEGER) AS y_90 FROM labels
