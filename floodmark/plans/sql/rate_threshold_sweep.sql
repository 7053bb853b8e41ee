-- uses: scoped_queries
WITH kept AS (
    SELECT scope, rate, label, count(*) AS n
    FROM (SELECT *, count(*) OVER (PARTITION BY scope, min, key) AS rate FROM scoped_queries)
    WHERE key IS NOT NULL AND label IS NOT NULL GROUP BY ALL
)
SELECT scope, threshold,
       sum(if(label = 1 AND rate >= threshold, n, 0))::BIGINT AS tp,
       sum(if(label = 0 AND rate < threshold, n, 0))::BIGINT AS tn,
       sum(if(label = 0 AND rate >= threshold, n, 0))::BIGINT AS fp,
       sum(if(label = 1 AND rate < threshold, n, 0))::BIGINT AS fn,
       fn / nullif(fn + tp, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr
FROM (SELECT DISTINCT scope, rate AS threshold FROM kept) JOIN kept USING (scope)
GROUP BY scope, threshold
