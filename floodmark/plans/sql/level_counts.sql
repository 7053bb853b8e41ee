-- Queries, names and addresses per minute under each domain level.
-- uses: logged_queries
WITH prefixes AS (
    SELECT minute, name, src_ip, level::INT AS level,
           [tld, sld, thirdld, fourthld, fifthld][1:level] AS labels
    FROM (SELECT *, unnest(range(1, 6)) AS level FROM logged_queries)
)
SELECT minute, level, array_to_string(labels, '.') AS domain, count(*) AS n_queries,
       count(DISTINCT name) AS n_names, count(DISTINCT src_ip) AS n_ips
FROM prefixes WHERE NOT list_contains(labels, '') GROUP BY ALL
