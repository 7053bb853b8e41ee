-- uses: judged_logged_queries, flood_allow_list
SELECT sld, count(DISTINCT minute) FILTER (in_flood) AS n_minutes,
       count(*) FILTER (in_flood) AS n_queries, count(DISTINCT a.name) AS n_allowed_names,
       count(a.name) FILTER (in_flood) AS n_answered,
       count(*) FILTER (in_flood AND a.name IS NULL) AS n_dropped
FROM judged_logged_queries LEFT JOIN flood_allow_list a USING (sld, name)
GROUP BY sld HAVING n_minutes > 0
