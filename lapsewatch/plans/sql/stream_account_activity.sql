WITH s AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, true AS is_out, ts, amt FROM trx WHERE ts IS NOT NULL
  UNION ALL
  SELECT DST_ACCOUNT AS ACCOUNT_ID, false AS is_out, ts, amt FROM trx WHERE ts IS NOT NULL
)
SELECT ACCOUNT_ID,
       count(*) FILTER (WHERE is_out) AS n_out,
       count(*) FILTER (WHERE NOT is_out) AS n_in,
       coalesce(sum(amt) FILTER (WHERE is_out), 0) AS amt_out,
       coalesce(sum(amt) FILTER (WHERE NOT is_out), 0) AS amt_in,
       max(ts) AS last_time
FROM s GROUP BY ACCOUNT_ID
