-- Each address and zone that share an attack query.
SELECT DISTINCT src_ip, sld FROM labelled_queries
WHERE label = 1 AND sld IS NOT NULL AND src_ip IS NOT NULL
