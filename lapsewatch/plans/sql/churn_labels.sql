WITH act AS (
  SELECT DISTINCT a.ACCOUNT_ID, CAST(t.ts AS DATE) AS day
  FROM trx t JOIN pop a ON a.ACCOUNT_ID = t.SRC_ACCOUNT OR a.ACCOUNT_ID = t.DST_ACCOUNT
  WHERE CAST(t.ts AS DATE) > DATE '2024-01-31' AND CAST(t.ts AS DATE) <= DATE '2024-03-31'
  UNION SELECT ACCOUNT_ID, DATE '2024-01-31' FROM pop),
nx AS (SELECT ACCOUNT_ID, day, lead(day) OVER (PARTITION BY ACCOUNT_ID ORDER BY day) AS nxt FROM act),
ev AS (SELECT ACCOUNT_ID, min(day) FILTER (WHERE nxt IS NULL OR nxt > day + 30) + 30 AS eday FROM nx GROUP BY ACCOUNT_ID)
SELECT ACCOUNT_ID,
  CAST(CASE WHEN eday <= DATE '2024-03-31' THEN date_diff('day', DATE '2024-01-31', eday) ELSE 60 END AS DOUBLE) AS DURATION_DAYS,
  CAST(eday <= DATE '2024-03-31' AS INTEGER) AS EVENT_FLAG
FROM ev
