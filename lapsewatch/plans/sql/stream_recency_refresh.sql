WITH last_side AS (
  SELECT ACCOUNT_ID, max(ts) FILTER (WHERE side = 'out') AS last_out, max(ts) FILTER (WHERE side = 'in') AS last_in
  FROM (
    SELECT SRC_ACCOUNT AS ACCOUNT_ID, 'out' AS side, ts FROM trx WHERE ts IS NOT NULL
    UNION ALL SELECT DST_ACCOUNT, 'in', ts FROM trx WHERE ts IS NOT NULL
  ) GROUP BY ACCOUNT_ID
),
clock AS (SELECT CAST(max(ts) AS DATE) AS as_of_day FROM trx)
SELECT p.ACCOUNT_ID, c.as_of_day,
       CAST(coalesce(greatest(floor(epoch_us(CAST(c.as_of_day AS TIMESTAMP) - l.last_out) / 86400000000.0), 0), 0) AS BIGINT)
         AS out_days_since_last_txn,
       CAST(coalesce(greatest(floor(epoch_us(CAST(c.as_of_day AS TIMESTAMP) - l.last_in) / 86400000000.0), 0), 0) AS BIGINT)
         AS in_days_since_last_txn
FROM pop p LEFT JOIN last_side l USING (ACCOUNT_ID) CROSS JOIN clock c
