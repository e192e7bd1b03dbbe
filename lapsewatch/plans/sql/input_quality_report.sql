WITH k AS (SELECT trim(ACCOUNT_ID) AS ACCOUNT_ID, ACCOUNT_TYPE, ACCOUNT_OPEN_DATE, GENDER, REGION FROM kyc),
rules AS (
  SELECT 'transfers' AS table_name, 'bad_time' AS rule, (SELECT count(*) FROM trx WHERE ts IS NULL) AS violations
  UNION ALL SELECT 'transfers', 'null_amount', (SELECT count(*) FROM transfers WHERE TRX_AMT IS NULL OR isnan(TRX_AMT))
  UNION ALL SELECT 'transfers', 'negative_amount', (SELECT count(*) FROM transfers WHERE NOT isnan(TRX_AMT) AND TRX_AMT < 0)
  UNION ALL SELECT 'transfers', 'null_type', (SELECT count(*) FROM transfers WHERE TRX_TYPE IS NULL)
  UNION ALL SELECT 'transfers', 'self_transfer', (SELECT count(*) FROM transfers WHERE SRC_ACCOUNT = DST_ACCOUNT)
  UNION ALL SELECT 'transfers', 'repeated_row',
    (SELECT count(*) FROM transfers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers))
  UNION ALL SELECT 'transfers', 'outside_period',
    (SELECT count(*) FROM trx WHERE ts < TIMESTAMP '2024-01-01 00:00:00' OR ts >= TIMESTAMP '2024-04-01 00:00:00')
  UNION ALL SELECT 'dayend_balance', 'null_balance',
    (SELECT count(*) FROM dayend_balance WHERE AVAILABLE_BALANCE IS NULL OR isnan(AVAILABLE_BALANCE))
  UNION ALL SELECT 'dayend_balance', 'non_positive',
    (SELECT count(*) FROM dayend_balance WHERE NOT isnan(AVAILABLE_BALANCE) AND AVAILABLE_BALANCE <= 0)
  UNION ALL SELECT 'dayend_balance', 'repeated_day',
    (SELECT count(*) FROM dayend_balance) - (SELECT count(*) FROM (SELECT DISTINCT ACCOUNT_ID, "DATE" FROM dayend_balance))
  UNION ALL SELECT 'kyc', 'repeated_row', (SELECT count(*) FROM k) - (SELECT count(*) FROM (SELECT DISTINCT * FROM k))
  UNION ALL SELECT 'kyc', 'conflicting_ids',
    (SELECT count(*) FROM (SELECT ACCOUNT_ID FROM (SELECT DISTINCT * FROM k) GROUP BY ACCOUNT_ID HAVING count(*) >= 2))
  UNION ALL SELECT 'kyc', 'null_open_date', (SELECT count(*) FROM k WHERE ACCOUNT_OPEN_DATE IS NULL)
  UNION ALL SELECT 'kyc', 'future_open_date', (SELECT count(*) FROM k WHERE ACCOUNT_OPEN_DATE > DATE '2024-03-31')
  UNION ALL SELECT 'train_labels', 'repeated_row',
    (SELECT count(*) FROM train_labels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_labels))
  UNION ALL SELECT 'train_labels', 'invalid_label',
    (SELECT count(*) FROM train_labels WHERE NOT coalesce(DURATION_DAYS IS NOT NULL AND NOT isnan(DURATION_DAYS)
       AND isfinite(DURATION_DAYS) AND DURATION_DAYS >= 0 AND EVENT_FLAG IN (0, 1), false))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
