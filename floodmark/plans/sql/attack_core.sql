-- uses: attack_links
WITH RECURSIVE steps AS (
    SELECT src_ip, sld, false AS is_stable FROM attack_links
    UNION ALL
    SELECT src_ip, sld, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY sld) >= 3
                    AND count(*) OVER (PARTITION BY src_ip) >= 3 AS stays
          FROM steps WHERE NOT is_stable)
    QUALIFY stays
), marked AS (
    SELECT src_ip, sld, is_stable FROM attack_links
    LEFT JOIN (SELECT * FROM steps WHERE is_stable) USING (src_ip, sld)
)
SELECT * FROM (
    SELECT 'client' AS kind, src_ip AS node, count(is_stable) AS core_links, count(*) AS all_links
    FROM marked GROUP BY src_ip
    UNION ALL
    SELECT 'zone', sld, count(is_stable), count(*) FROM marked GROUP BY sld
) WHERE core_links > 0
