-- uses: stream_parse, stream_zone_stats, judged_logged_queries
WITH flooded AS (
    SELECT batch, sld FROM stream_zone_stats WHERE n_queries > 96 AND sld != 'in-addr'
), calm AS (
    SELECT NULL AS batch, name, src_ip FROM judged_logged_queries WHERE NOT in_flood
    UNION
    SELECT batch, name, src_ip FROM stream_parse ANTI JOIN flooded USING (batch, sld)
)
SELECT shard, record_offset, batch, sld, name, src_ip,
       CASE WHEN NOT EXISTS (FROM flooded f WHERE f.batch = q.batch - 1 AND f.sld = q.sld)
                 THEN 'pass'
            WHEN (SELECT count(DISTINCT c.src_ip) FROM calm c
                  WHERE c.name = q.name AND (c.batch IS NULL OR c.batch < q.batch)) >= 2
                 THEN 'allow'
            ELSE 'drop' END AS action
FROM stream_parse q
