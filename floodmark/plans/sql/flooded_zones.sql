-- uses: judged_logged_queries
SELECT minute, sld, count(*) AS queries, count(*) FILTER (is_flagged) AS flagged
FROM judged_logged_queries GROUP BY minute, sld HAVING flagged > 0
