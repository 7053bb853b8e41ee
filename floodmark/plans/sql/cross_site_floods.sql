-- uses: judged_logged_queries
SELECT minute, sld, count(*) AS n_queries, count(DISTINCT site) AS n_sites,
       first(site ORDER BY n_site DESC, site) AS top_site, max(n_site) AS top_site_queries,
       top_site_queries > 96 AS seen_locally
FROM (SELECT *, count(*) OVER (PARTITION BY minute, sld, site) AS n_site FROM judged_logged_queries)
WHERE in_flood GROUP BY minute, sld
