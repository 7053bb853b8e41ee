-- uses: name_levels
WITH distinct_rows AS (SELECT DISTINCT * FROM labelled_queries),
     named AS (SELECT q.sld, q.thirdld, l FROM labelled_queries q
               JOIN name_levels l ON l.name = lower(q.name))
SELECT 'all' AS check_name, count(*) AS n_rows FROM labelled_queries
UNION ALL
SELECT 'null_field', count(*) - (SELECT count(*) FROM labelled_queries WHERE COLUMNS(*) IS NOT NULL)
FROM labelled_queries
UNION ALL
SELECT 'repeated_row', count(*) - (SELECT count(*) FROM distinct_rows) FROM labelled_queries
UNION ALL
SELECT 'shared_id', count(*) FROM labelled_queries
WHERE id IN (SELECT id FROM distinct_rows GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'minute_mismatch', count(*) FROM labelled_queries WHERE min != sec // 60
UNION ALL
SELECT 'sld_mismatch', count(*) FROM named WHERE lower(sld) != l.sld
UNION ALL
SELECT 'thirdld_mismatch', count(*) FROM named WHERE lower(thirdld) != l.thirdld
