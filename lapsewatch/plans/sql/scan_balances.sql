SELECT ACCOUNT_ID, "DATE", CASE WHEN isnan(AVAILABLE_BALANCE) THEN NULL ELSE AVAILABLE_BALANCE END AS AVAILABLE_BALANCE FROM dayend_balance
