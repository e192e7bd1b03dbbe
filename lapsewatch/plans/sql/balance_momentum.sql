SELECT ACCOUNT_ID,
  CASE WHEN m30 + 1 = 0 OR NOT isfinite(last / (m30 + 1)) THEN 0 ELSE last / (m30 + 1) END AS bal_last_vs_30d_mean
FROM (
  SELECT p.ACCOUNT_ID, coalesce(avg(b.b) FILTER (WHERE b.d = DATE '2024-03-31'), 0) AS last,
         coalesce(avg(b.b) FILTER (WHERE b.d >= DATE '2024-03-02'), 0) AS m30
  FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
  GROUP BY p.ACCOUNT_ID
)
