WITH joined AS (
  SELECT l.DURATION_DAYS AS d, l.EVENT_FLAG AS e, p.* FROM labels l LEFT JOIN profiles p USING (ACCOUNT_ID)
),
long AS (
  SELECT 'all' AS attribute, 'all' AS value, d, e FROM joined
  UNION ALL SELECT 'ACCOUNT_TYPE', coalesce(ACCOUNT_TYPE, 'missing'), d, e FROM joined
  UNION ALL SELECT 'GENDER', coalesce(GENDER, 'missing'), d, e FROM joined
  UNION ALL SELECT 'REGION', coalesce(REGION, 'missing'), d, e FROM joined
  UNION ALL SELECT 'tenure_years',
    coalesce(CAST(greatest(CAST(floor((DATE '2024-03-31' - ACCOUNT_OPEN_DATE) / 365.0) AS BIGINT), 0) AS VARCHAR), 'missing'), d, e
  FROM joined WHERE ACCOUNT_OPEN_DATE IS NOT NULL
  UNION ALL SELECT 'tenure_years', 'missing', d, e FROM joined WHERE ACCOUNT_OPEN_DATE IS NULL
),
per AS (
  SELECT attribute, value, d, count(*) AS n, count(*) FILTER (e = 1) AS events, count(*) FILTER (e = 0) AS censored
  FROM long GROUP BY ALL
),
risk AS (
  SELECT a.attribute, a.value, a.d, a.events, a.censored, sum(b.n) AS at_risk
  FROM per a JOIN per b ON a.attribute = b.attribute AND a.value = b.value AND b.d >= a.d GROUP BY ALL
)
SELECT a.attribute, a.value, a.d AS duration, CAST(a.at_risk AS BIGINT) AS at_risk, a.events, a.censored,
       product(1 - b.events / b.at_risk) AS survival
FROM risk a JOIN risk b ON a.attribute = b.attribute AND a.value = b.value AND b.d <= a.d GROUP BY ALL
