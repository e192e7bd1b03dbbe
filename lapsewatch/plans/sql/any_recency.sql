SELECT ACCOUNT_ID, least(out_days_since_last_txn, in_days_since_last_txn) AS days_since_last_any_txn FROM (
SELECT p.ACCOUNT_ID,
  coalesce(greatest(CAST(floor((epoch(TIMESTAMP '2024-03-31 00:00:00') - epoch(max(s.ts) FILTER (WHERE s.side = 'out'))) / 86400) AS BIGINT), 0), 0) AS out_days_since_last_txn,
  coalesce(greatest(CAST(floor((epoch(TIMESTAMP '2024-03-31 00:00:00') - epoch(max(s.ts) FILTER (WHERE s.side = 'in'))) / 86400) AS BIGINT), 0), 0) AS in_days_since_last_txn
FROM pop p LEFT JOIN sides s USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
)
