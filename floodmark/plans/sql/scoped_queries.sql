-- Each labelled query twice: keyed by its zone and by its address.
SELECT 'zone' AS scope, sld AS key, min, sec, id, label FROM labelled_queries
UNION ALL
SELECT 'client', src_ip, min, sec, id, label FROM labelled_queries
