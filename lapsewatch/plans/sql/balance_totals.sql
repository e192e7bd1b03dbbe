SELECT p.ACCOUNT_ID,
  coalesce(avg(b.b) , 0) AS bal_mean_total,
  coalesce(stddev_samp(b.b) , 0) AS bal_std_total,
  coalesce(min(b.b) , 0) AS bal_min_total,
  coalesce(max(b.b) , 0) AS bal_max_total,
  count(b.b)  AS bal_days_total
FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
