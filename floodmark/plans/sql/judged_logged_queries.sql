-- The logs' queries with their zone's rate in that minute and the recorded tree's verdict.
-- uses: logged_queries, tree_leaves
SELECT site, minute, sld, name, src_ip, src_port, n_zone, min_rate IS NOT NULL AS is_flagged,
       n_zone > 96 AND sld != 'in-addr' AS in_flood
FROM (SELECT *, count(*) OVER (PARTITION BY minute, sld) AS n_zone FROM logged_queries)
LEFT JOIN tree_leaves
    ON n_zone BETWEEN min_rate AND max_rate AND length(name) BETWEEN min_length AND max_length
    AND len(string_split(name, '.')) <= max_depth AND (reverse_too OR sld != 'in-addr')
