SELECT ACCOUNT_ID,
  (out_n_7 + in_n_7 + 1) / (out_n_30 + in_n_30 + 1) AS activity_rate_7_vs_30,
  (out_n_30 + in_n_30 + 1) / (out_n_90 + in_n_90 + 1) AS activity_rate_30_vs_90
FROM (
SELECT p.ACCOUNT_ID,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS out_n_1,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS out_n_3,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS out_n_7,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS out_n_14,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS out_n_30,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS out_n_60,
  count(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS out_n_90,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00') AS in_n_1,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00') AS in_n_3,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00') AS in_n_7,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00') AS in_n_14,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00') AS in_n_30,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00') AS in_n_60,
  count(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00') AS in_n_90,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS out_a_1,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS out_a_3,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS out_a_7,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS out_a_14,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS out_a_30,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS out_a_60,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'out' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS out_a_90,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-31 00:00:00'), 0) AS in_a_1,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-29 00:00:00'), 0) AS in_a_3,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-25 00:00:00'), 0) AS in_a_7,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-18 00:00:00'), 0) AS in_a_14,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-03-02 00:00:00'), 0) AS in_a_30,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-02-01 00:00:00'), 0) AS in_a_60,
  coalesce(sum(s.amt) FILTER (WHERE s.side = 'in' AND s.ts >= TIMESTAMP '2024-01-02 00:00:00'), 0) AS in_a_90
FROM pop p LEFT JOIN sides s USING (ACCOUNT_ID)
GROUP BY p.ACCOUNT_ID
)
