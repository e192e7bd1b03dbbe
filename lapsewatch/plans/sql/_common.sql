WITH pop AS (
  SELECT ACCOUNT_ID FROM train_labels UNION SELECT ACCOUNT_ID FROM scoring_accounts
),
trx AS (
  SELECT SRC_ACCOUNT, DST_ACCOUNT,
         CASE WHEN regexp_full_match(TRX_DATETIME, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN try_cast(replace(TRX_DATETIME, 'T', ' ') AS TIMESTAMP) END AS ts,
         TRX_TYPE,
         CASE WHEN isnan(TRX_AMT) THEN NULL ELSE TRX_AMT END AS amt
  FROM transfers
),
sides AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, 'out' AS side, ts, CAST(ts AS DATE) AS day, TRX_TYPE, amt FROM trx
  WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
    AND SRC_ACCOUNT IN (SELECT ACCOUNT_ID FROM pop)
  UNION ALL
  SELECT DST_ACCOUNT AS ACCOUNT_ID, 'in' AS side, ts, CAST(ts AS DATE) AS day, TRX_TYPE, amt FROM trx
  WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
    AND DST_ACCOUNT IN (SELECT ACCOUNT_ID FROM pop)
),
bal AS (
  SELECT ACCOUNT_ID, "DATE" AS d, CASE WHEN isnan(AVAILABLE_BALANCE) THEN NULL ELSE AVAILABLE_BALANCE END AS b
  FROM dayend_balance
  WHERE ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM pop) AND "DATE" >= DATE '2024-01-01' AND "DATE" <= DATE '2024-03-31'
),
labels AS (
  SELECT DISTINCT ACCOUNT_ID, DURATION_DAYS, EVENT_FLAG FROM train_labels
  WHERE DURATION_DAYS IS NOT NULL AND NOT isnan(DURATION_DAYS) AND isfinite(DURATION_DAYS)
    AND DURATION_DAYS >= 0 AND EVENT_FLAG IN (0, 1)
),
kyc_rows AS (
  SELECT DISTINCT trim(ACCOUNT_ID) AS ACCOUNT_ID, ACCOUNT_TYPE, ACCOUNT_OPEN_DATE, GENDER, REGION FROM kyc
),
profiles AS (
  SELECT * FROM kyc_rows
  WHERE ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM kyc_rows GROUP BY ACCOUNT_ID HAVING count(*) = 1)
)
