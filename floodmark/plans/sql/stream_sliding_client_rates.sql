-- uses: topic_queries
SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, src_ip, count(*) AS n_queries,
       count(*) FILTER (qtype = 'ANY') AS n_any
FROM (SELECT *, unnest(range(5)) AS back FROM topic_queries)
GROUP BY ALL HAVING n_queries >= 25
