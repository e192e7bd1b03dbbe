WITH b AS (
  SELECT ACCOUNT_ID, "DATE", CASE WHEN isnan(AVAILABLE_BALANCE) THEN NULL ELSE AVAILABLE_BALANCE END AS v FROM dayend_balance
),
latest AS (
  SELECT ACCOUNT_ID, max("DATE") AS d FROM b WHERE v IS NOT NULL GROUP BY ACCOUNT_ID
)
SELECT l.ACCOUNT_ID, l.d AS "DATE", avg(b.v) AS AVAILABLE_BALANCE
FROM latest l JOIN b ON b.ACCOUNT_ID = l.ACCOUNT_ID AND b."DATE" = l.d AND b.v IS NOT NULL
GROUP BY l.ACCOUNT_ID, l.d
