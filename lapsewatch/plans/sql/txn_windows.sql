SELECT p.ACCOUNT_ID,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS out_txn_count_1d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS out_amt_sum_1d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS out_amt_mean_1d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS out_active_days_1d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS out_txn_count_3d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS out_amt_sum_3d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS out_amt_mean_3d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS out_active_days_3d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS out_txn_count_7d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS out_amt_sum_7d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS out_amt_mean_7d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS out_active_days_7d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS out_txn_count_14d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS out_amt_sum_14d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS out_amt_mean_14d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS out_active_days_14d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS out_txn_count_30d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS out_amt_sum_30d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS out_amt_mean_30d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS out_active_days_30d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS out_txn_count_60d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS out_amt_sum_60d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS out_amt_mean_60d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS out_active_days_60d,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS out_txn_count_90d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS out_amt_sum_90d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS out_amt_mean_90d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS out_active_days_90d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS in_txn_count_1d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS in_amt_sum_1d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS in_amt_mean_1d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS in_active_days_1d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS in_txn_count_3d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS in_amt_sum_3d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS in_amt_mean_3d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS in_active_days_3d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS in_txn_count_7d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS in_amt_sum_7d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS in_amt_mean_7d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS in_active_days_7d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS in_txn_count_14d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS in_amt_sum_14d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS in_amt_mean_14d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS in_active_days_14d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS in_txn_count_30d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS in_amt_sum_30d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS in_amt_mean_30d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS in_active_days_30d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS in_txn_count_60d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS in_amt_sum_60d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS in_amt_mean_60d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS in_active_days_60d,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS in_txn_count_90d,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS in_amt_sum_90d,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS in_amt_mean_90d,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS in_active_days_90d
FROM pop p LEFT JOIN sides s USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
