-- uses: logged_queries
WITH RECURSIVE links AS (
    SELECT DISTINCT src_ip, sld FROM logged_queries WHERE sld != ''
), arcs AS (
    SELECT 'client' AS kind, src_ip AS node, 'zone' AS other_kind, sld AS other FROM links
    UNION ALL
    SELECT 'zone', sld, 'client', src_ip FROM links
), nodes AS (
    SELECT *, CASE WHEN is_listed THEN 1 / count_if(is_listed) OVER () ELSE 0 END AS start
    FROM (SELECT kind, node, count(*) AS n_links,
                 kind = 'zone'
                     AND EXISTS (SELECT 1 FROM attacked_zones WHERE sld = node) AS is_listed
          FROM arcs GROUP BY kind, node)
), steps AS (
    SELECT 0 AS step, kind, node, n_links, is_listed, start AS risk FROM nodes
    UNION ALL
    SELECT s.step + 1, n.kind, n.node, n.n_links, n.is_listed,
           0.15 * n.start + 0.85 * sum(s.risk / s.n_links)
    FROM nodes n JOIN arcs a USING (kind, node)
    JOIN steps s ON s.kind = a.other_kind AND s.node = a.other AND s.step < 10
    GROUP BY s.step, n.kind, n.node, n.n_links, n.is_listed, n.start
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
