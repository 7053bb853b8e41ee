-- uses: judged_logged_queries
WITH networks AS (
    SELECT sld,
           CASE WHEN regexp_full_match(src_ip, '[0-9]+(\.[0-9]+){3}')
                THEN rtrim(src_ip, '0123456789') || '0/24' ELSE src_ip END AS network,
           count(*) AS n_flagged, count(DISTINCT src_ip) AS n_ips
    FROM judged_logged_queries WHERE is_flagged GROUP BY ALL
)
SELECT sld,
       (row_number() OVER (PARTITION BY sld ORDER BY n_flagged DESC, network))::INT AS position,
       network, n_flagged, n_ips, n_flagged / sum(n_flagged) OVER (PARTITION BY sld) AS share
FROM networks QUALIFY position <= 10
