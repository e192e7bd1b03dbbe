WITH cutoffs AS (SELECT unnest([DATE '2024-01-31', DATE '2024-02-29']) AS cutoff),
moves AS (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, CAST(ts AS DATE) AS day, amt FROM trx WHERE ts IS NOT NULL
  UNION ALL SELECT DST_ACCOUNT, CAST(ts AS DATE), amt FROM trx WHERE ts IS NOT NULL
),
per AS (
  SELECT cutoff, ACCOUNT_ID,
         count(amt) FILTER (day > cutoff - 7 AND day <= cutoff) AS n7,
         count(amt) FILTER (day > cutoff - 30 AND day <= cutoff) AS n30,
         count(amt) FILTER (day > cutoff AND day <= cutoff + 30) AS after,
         count(*) FILTER (day > cutoff AND day <= cutoff + 30) AS anything
  FROM moves, cutoffs WHERE ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM pop) GROUP BY ALL
),
rated AS (SELECT *, (n7 + 1) / (n30 + 1) AS rate FROM per WHERE n30 > 0),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY cutoff ORDER BY rate DESC) + (count(*) OVER (PARTITION BY cutoff, rate) - 1) / 2.0 AS r,
         count(*) OVER (PARTITION BY cutoff) AS n
  FROM rated
)
SELECT cutoff, CAST(ceil(round(10 * r / n, 9)) AS INTEGER) AS decile, count(*) AS accounts,
       count(*) FILTER (anything = 0) AS churned, count(*) FILTER (anything = 0) / count(*) AS churn_rate,
       CAST(sum(n30) AS BIGINT) AS txn_before, CAST(sum(after) AS BIGINT) AS txn_after
FROM ranked GROUP BY ALL
