-- uses: logged_queries
SELECT minute, src_ip, count(*) AS n_queries, count(*) FILTER (qtype = 'ANY') AS n_any,
       count(DISTINCT sld) AS n_zones, count(DISTINCT ns_ip) AS n_servers,
       first(src_port ORDER BY n_port DESC, src_port) AS top_port
FROM (SELECT *, count(*) OVER (PARTITION BY minute, src_ip, src_port) AS n_port FROM logged_queries)
GROUP BY minute, src_ip HAVING n_queries >= 20 AND n_any >= n_queries / 2
