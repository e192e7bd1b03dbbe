WITH top AS (
  SELECT side, rnk AS rank, TRX_TYPE, n,
         CASE WHEN row_number() OVER (PARTITION BY side, base ORDER BY rnk) = 1 THEN base
              ELSE base || '_' || CAST(row_number() OVER (PARTITION BY side, base ORDER BY rnk) AS VARCHAR) END AS slug
  FROM (
    SELECT side, TRX_TYPE, n, row_number() OVER (PARTITION BY side ORDER BY n DESC, TRX_TYPE) AS rnk,
           trim(regexp_replace(lower(TRX_TYPE), '[^\p{L}\p{N}]', '_', 'g'), '_') AS base
    FROM (SELECT side, TRX_TYPE, count(*) AS n FROM sides WHERE TRX_TYPE IS NOT NULL GROUP BY side, TRX_TYPE)
  ) WHERE rnk <= 12
),
piv AS (
  SELECT p.ACCOUNT_ID, t.side, t.slug, count(s.amt) AS type_count
  FROM pop p CROSS JOIN top t
  LEFT JOIN sides s ON s.ACCOUNT_ID = p.ACCOUNT_ID AND s.side = t.side AND s.TRX_TYPE = t.TRX_TYPE
  GROUP BY p.ACCOUNT_ID, t.side, t.slug),
tot AS (SELECT p.ACCOUNT_ID, g.side, count(s.amt) AS n FROM pop p CROSS JOIN (VALUES ('out'), ('in')) g(side)
        LEFT JOIN sides s ON s.ACCOUNT_ID = p.ACCOUNT_ID AND s.side = g.side GROUP BY 1, 2)
SELECT piv.ACCOUNT_ID, piv.side, piv.slug, CASE WHEN tot.n > 0 THEN piv.type_count / tot.n ELSE 0 END AS share
FROM piv JOIN tot USING (ACCOUNT_ID, side)
