WITH top AS (
  SELECT side, rnk AS rank, TRX_TYPE, n,
         CASE WHEN row_number() OVER (PARTITION BY side, base ORDER BY rnk) = 1 THEN base
              ELSE base || '_' || CAST(row_number() OVER (PARTITION BY side, base ORDER BY rnk) AS VARCHAR) END AS slug
  FROM (
    SELECT side, TRX_TYPE, n, row_number() OVER (PARTITION BY side ORDER BY n DESC, TRX_TYPE) AS rnk,
           trim(regexp_replace(lower(TRX_TYPE), '[^\p{L}\p{N}]', '_', 'g'), '_') AS base
    FROM (SELECT side, TRX_TYPE, count(*) AS n FROM sides WHERE TRX_TYPE IS NOT NULL GROUP BY side, TRX_TYPE)
  ) WHERE rnk <= 12
)
SELECT side, CAST(rank AS INTEGER) AS rank, TRX_TYPE, n, slug FROM top
