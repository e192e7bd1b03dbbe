SELECT ACCOUNT_ID, DURATION_DAYS, EVENT_FLAG FROM labels
