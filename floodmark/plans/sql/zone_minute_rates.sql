SELECT min::BIGINT AS minute, sld, count(*) AS n_queries, ln(count(*)) AS gpm,
       ln(nullif(count(name), 0)) AS nsp, ln(nullif(count(src_ip), 0)) AS ipsp,
       count(DISTINCT lower(name)) AS n_names, count(DISTINCT src_ip) AS n_ips
FROM labelled_queries WHERE sld IS NOT NULL GROUP BY min, sld
