SELECT p.ACCOUNT_ID,
  count(s.amt) FILTER (WHERE s.side = 'out') AS out_txn_count_total,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out'), 0) AS out_amt_sum_total,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'out'), 0) AS out_amt_mean_total,
  coalesce(stddev_samp(s.amt) FILTER (WHERE s.side = 'out'), 0) AS out_amt_std_total,
  coalesce(max(s.amt) FILTER (WHERE s.side = 'out'), 0) AS out_amt_max_total,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'out') AS out_active_days_total,
  count(s.amt) FILTER (WHERE s.side = 'in') AS in_txn_count_total,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in'), 0) AS in_amt_sum_total,
  coalesce(avg(s.amt) FILTER (WHERE s.side = 'in'), 0) AS in_amt_mean_total,
  coalesce(stddev_samp(s.amt) FILTER (WHERE s.side = 'in'), 0) AS in_amt_std_total,
  coalesce(max(s.amt) FILTER (WHERE s.side = 'in'), 0) AS in_amt_max_total,
  count(DISTINCT s.day) FILTER (WHERE s.side = 'in') AS in_active_days_total
FROM pop p LEFT JOIN sides s USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
