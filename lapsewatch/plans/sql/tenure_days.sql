SELECT p.ACCOUNT_ID, CAST(coalesce(greatest(date_diff('day', k.ACCOUNT_OPEN_DATE, DATE '2024-03-31'), 0), 0) AS BIGINT) AS tenure_days
FROM pop p LEFT JOIN profiles k USING (ACCOUNT_ID)
