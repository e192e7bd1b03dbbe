SELECT p.ACCOUNT_ID,
  coalesce(max(b.b) - min(b.b), 0) AS bal_range_total,
  coalesce(regr_slope(b.b, CAST(date_diff('day', DATE '2024-01-01', b.d) AS DOUBLE)), 0) AS bal_slope_total
FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
