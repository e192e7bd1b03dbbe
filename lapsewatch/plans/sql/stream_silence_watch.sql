WITH s AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, ts FROM trx WHERE ts IS NOT NULL
  UNION ALL SELECT DST_ACCOUNT, ts FROM trx WHERE ts IS NOT NULL
),
last_seen AS (SELECT ACCOUNT_ID, max(ts) AS last_time FROM s GROUP BY ACCOUNT_ID),
clock AS (SELECT max(ts) AS as_of FROM trx)
SELECT p.ACCOUNT_ID, l.last_time,
       CAST(floor(epoch_us(c.as_of - l.last_time) / 86400000000.0) AS BIGINT) AS silent_days,
       l.last_time IS NULL OR floor(epoch_us(c.as_of - l.last_time) / 86400000000.0) >= 30 AS flagged
FROM pop p LEFT JOIN last_seen l USING (ACCOUNT_ID) CROSS JOIN clock c
