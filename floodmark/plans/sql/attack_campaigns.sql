WITH RECURSIVE links AS (
    SELECT sld, src_ip, count(*) AS n FROM labelled_queries
    WHERE label = 1 AND sld IS NOT NULL AND src_ip IS NOT NULL GROUP BY ALL HAVING n >= 2
), neighbours AS (
    SELECT DISTINCT a.sld, b.sld AS other FROM links a JOIN links b USING (src_ip)
), reachable AS (
    SELECT sld, other FROM neighbours WHERE other <= sld
    UNION
    SELECT n.sld, r.other FROM neighbours n JOIN reachable r ON r.sld = n.other
    WHERE r.other < n.sld
), members AS (
    SELECT sld, min(other) AS campaign FROM reachable GROUP BY sld
), campaigns AS (
    SELECT campaign, count(DISTINCT sld) AS n_zones, count(DISTINCT src_ip) AS n_ips,
           sum(n)::BIGINT AS n_queries
    FROM members JOIN links USING (sld) GROUP BY campaign
)
SELECT sld, campaign, n_zones, n_ips, n_queries FROM members JOIN campaigns USING (campaign)
