-- uses: judged_logged_queries
SELECT src_ip, count(*) AS n_queries, count(DISTINCT name) AS n_names,
       count(DISTINCT sld) AS n_zones, count(DISTINCT minute) AS n_minutes,
       count(DISTINCT src_port) AS n_ports, max(n_minute) AS peak_queries,
       count(*) FILTER (is_flagged) AS n_flagged
FROM (SELECT *, count(*) OVER (PARTITION BY src_ip, minute) AS n_minute FROM judged_logged_queries)
GROUP BY src_ip
