WITH ol AS (SELECT p.*, l.DURATION_DAYS, l.EVENT_FLAG FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) WHERE p.split = 'oof'),
ci AS (SELECT a.model, count(*) AS comparable,
  count(*) FILTER (WHERE a.risk > b.risk) AS concordant, count(*) FILTER (WHERE a.risk = b.risk) AS tied,
  (count(*) FILTER (WHERE a.risk > b.risk) + 0.5 * count(*) FILTER (WHERE a.risk = b.risk)) / count(*) AS c_index
FROM ol a JOIN ol b ON a.model = b.model AND a.EVENT_FLAG = 1
  AND (a.DURATION_DAYS < b.DURATION_DAYS OR (a.DURATION_DAYS = b.DURATION_DAYS AND b.EVENT_FLAG = 0))
GROUP BY a.model)
SELECT m.model, coalesce(ci.comparable, 0) AS comparable, coalesce(ci.concordant, 0) AS concordant, coalesce(ci.tied, 0) AS tied, ci.c_index
FROM (SELECT DISTINCT model FROM ol) m LEFT JOIN ci USING (model)
