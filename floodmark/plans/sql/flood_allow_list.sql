-- uses: judged_logged_queries
SELECT sld, name, count(DISTINCT src_ip) FILTER (NOT in_flood) AS n_calm_ips,
       count(*) FILTER (NOT in_flood) AS n_calm_queries,
       count(*) FILTER (in_flood) AS n_flood_queries
FROM judged_logged_queries
WHERE sld IN (SELECT sld FROM judged_logged_queries WHERE in_flood)
GROUP BY sld, name HAVING n_calm_ips >= 2
