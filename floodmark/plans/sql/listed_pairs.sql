-- One row per occurrence of a character pair in either name list.
WITH names AS (
    SELECT 'known' AS list, lower(name) AS name FROM known_names
    UNION ALL
    SELECT 'common', lower(name) FROM common_names
)
SELECT list, CASE WHEN length(name) < 2 THEN '' ELSE name[i] || ' ' || name[i + 1] END AS pair
FROM (SELECT *, unnest(range(1, greatest(length(name), 2))) AS i FROM names)
