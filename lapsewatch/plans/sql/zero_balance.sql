SELECT p.ACCOUNT_ID,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-31' AND b.b <= 0) AS zero_bal_days_1d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-31' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-03-31') + 0.000001) AS zero_bal_ratio_1d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-29' AND b.b <= 0) AS zero_bal_days_3d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-29' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-03-29') + 0.000001) AS zero_bal_ratio_3d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-25' AND b.b <= 0) AS zero_bal_days_7d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-25' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-03-25') + 0.000001) AS zero_bal_ratio_7d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-18' AND b.b <= 0) AS zero_bal_days_14d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-18' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-03-18') + 0.000001) AS zero_bal_ratio_14d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-02' AND b.b <= 0) AS zero_bal_days_30d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-03-02' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-03-02') + 0.000001) AS zero_bal_ratio_30d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-02-01' AND b.b <= 0) AS zero_bal_days_60d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-02-01' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-02-01') + 0.000001) AS zero_bal_ratio_60d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-01-02' AND b.b <= 0) AS zero_bal_days_90d,
  count(b.b) FILTER (WHERE b.d >= DATE '2024-01-02' AND b.b <= 0) / (count(b.b) FILTER (WHERE b.d >= DATE '2024-01-02') + 0.000001) AS zero_bal_ratio_90d
FROM pop p LEFT JOIN bal b USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
