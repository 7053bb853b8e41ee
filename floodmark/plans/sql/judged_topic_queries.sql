-- The topic's queries with the recorded tree's verdict by arrival minute and by log minute.
-- uses: topic_queries, tree_leaves
WITH rated AS (
    SELECT shard, record_offset, batch, minute, sld, name,
           count(*) OVER (PARTITION BY sld, batch) AS n_by_arrival,
           count(*) OVER (PARTITION BY sld, minute) AS n_by_log_time
    FROM topic_queries
)
SELECT rated.*,
       count(*) FILTER (n_by_arrival BETWEEN min_rate AND max_rate) > 0 AS by_arrival,
       count(*) FILTER (n_by_log_time BETWEEN min_rate AND max_rate) > 0 AS by_log_time
FROM rated LEFT JOIN tree_leaves
    ON length(name) BETWEEN min_length AND max_length
    AND len(string_split(name, '.')) <= max_depth AND (reverse_too OR sld != 'in-addr')
GROUP BY ALL
