SELECT p.ACCOUNT_ID, coalesce(avg(b.b) FILTER (WHERE b.d = DATE '2024-03-31'), 0) AS bal_last
FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
