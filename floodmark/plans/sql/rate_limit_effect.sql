-- uses: scoped_queries
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY scope, min, key ORDER BY sec, id, label NULLS LAST) AS n
    FROM scoped_queries
), limited AS (
    SELECT *, key IS NULL OR n <= max_per_minute AS passes
    FROM (SELECT *, unnest([7, 12, 96]) AS max_per_minute FROM ranked)
)
SELECT scope, max_per_minute,
       count(*) FILTER (label = 1 AND passes) AS attack_passed,
       count(*) FILTER (label = 1 AND NOT passes) AS attack_dropped,
       count(*) FILTER (label = 0 AND passes) AS benign_passed,
       count(*) FILTER (label = 0 AND NOT passes) AS benign_dropped
FROM limited GROUP BY ALL
