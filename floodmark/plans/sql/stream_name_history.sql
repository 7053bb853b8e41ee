-- uses: logged_queries, topic_queries
SELECT name, sld, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_queries,
       name NOT IN (SELECT name FROM logged_queries) AS is_new
FROM (SELECT name, sld, ts FROM logged_queries UNION ALL SELECT name, sld, ts FROM topic_queries)
GROUP BY name, sld
