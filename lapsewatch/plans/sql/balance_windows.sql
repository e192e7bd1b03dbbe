SELECT p.ACCOUNT_ID,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-31'), 0) AS bal_mean_1d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-03-31'), 0) AS bal_std_1d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-03-31'), 0) AS bal_min_1d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-03-31'), 0) AS bal_max_1d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-31') AS bal_days_1d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-29'), 0) AS bal_mean_3d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-03-29'), 0) AS bal_std_3d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-03-29'), 0) AS bal_min_3d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-03-29'), 0) AS bal_max_3d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-29') AS bal_days_3d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-25'), 0) AS bal_mean_7d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-03-25'), 0) AS bal_std_7d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-03-25'), 0) AS bal_min_7d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-03-25'), 0) AS bal_max_7d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-25') AS bal_days_7d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-18'), 0) AS bal_mean_14d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-03-18'), 0) AS bal_std_14d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-03-18'), 0) AS bal_min_14d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-03-18'), 0) AS bal_max_14d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-18') AS bal_days_14d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-02'), 0) AS bal_mean_30d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-03-02'), 0) AS bal_std_30d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-03-02'), 0) AS bal_min_30d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-03-02'), 0) AS bal_max_30d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-02') AS bal_days_30d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-02-01'), 0) AS bal_mean_60d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-02-01'), 0) AS bal_std_60d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-02-01'), 0) AS bal_min_60d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-02-01'), 0) AS bal_max_60d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-02-01') AS bal_days_60d,
  coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-01-02'), 0) AS bal_mean_90d,
  coalesce(stddev_samp(b.b) FILTER (WHERE b.d >= DATE '2024-01-02'), 0) AS bal_std_90d,
  coalesce(min(b.b) FILTER (WHERE b.d >= DATE '2024-01-02'), 0) AS bal_min_90d,
  coalesce(max(b.b) FILTER (WHERE b.d >= DATE '2024-01-02'), 0) AS bal_max_90d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-01-02') AS bal_days_90d
FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
