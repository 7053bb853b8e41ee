WITH named AS (
    SELECT min, sld, lower(name) AS name, min(min) OVER same AS first_min, count(*) OVER same AS n
    FROM labelled_queries WHERE name IS NOT NULL AND sld IS NOT NULL
    WINDOW same AS (PARTITION BY sld, lower(name))
)
SELECT min::BIGINT AS minute, sld, count(DISTINCT name) AS n_names,
       count(DISTINCT name) FILTER (min = first_min) AS n_new, count(*) FILTER (n = 1) AS n_once,
       n_new / n_names AS new_share
FROM named GROUP BY min, sld
