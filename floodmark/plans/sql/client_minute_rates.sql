SELECT min::BIGINT AS minute, src_ip, count(*) AS n_queries, ln(count(*)) AS ipc,
       count(DISTINCT sld) AS n_zones
FROM labelled_queries WHERE src_ip IS NOT NULL GROUP BY min, src_ip
