SELECT ACCOUNT_ID, "DATE", avg(b) AS AVAILABLE_BALANCE, count(*) AS n_reports, coalesce(min(b) <> max(b), false) AS conflicting
FROM (SELECT ACCOUNT_ID, "DATE", CASE WHEN isnan(AVAILABLE_BALANCE) THEN NULL ELSE AVAILABLE_BALANCE END AS b FROM dayend_balance)
GROUP BY ACCOUNT_ID, "DATE"
