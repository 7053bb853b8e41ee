-- uses: tree_leaves
SELECT id, min::BIGINT AS minute, sld, name, n_zone, label,
       (min_rate IS NOT NULL)::DOUBLE AS prediction
FROM (SELECT *, count(*) OVER (PARTITION BY min, sld) AS n_zone FROM labelled_queries)
LEFT JOIN tree_leaves
    ON n_zone BETWEEN min_rate AND max_rate AND length(name) BETWEEN min_length AND max_length
    AND len(string_split(name, '.')) <= max_depth AND (reverse_too OR sld != 'in-addr')
WHERE name IS NOT NULL AND sld IS NOT NULL
