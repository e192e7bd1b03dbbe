SELECT p.ACCOUNT_ID, g.side,
  coalesce(median(s.amt), 0) AS amt_median,
  CASE WHEN count(DISTINCT s.day) > 0 THEN count(s.amt) / count(DISTINCT s.day) ELSE 0 END AS txn_per_active_day
FROM pop p CROSS JOIN (VALUES ('out'), ('in')) g(side)
LEFT JOIN sides s ON s.ACCOUNT_ID = p.ACCOUNT_ID AND s.side = g.side
GROUP BY p.ACCOUNT_ID, g.side
