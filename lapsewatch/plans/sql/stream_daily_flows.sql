SELECT CAST(ts AS DATE) AS day, TRX_TYPE, count(*) AS n, count(amt) AS n_amount, coalesce(sum(amt), 0) AS amt_sum
FROM trx WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE), TRX_TYPE
