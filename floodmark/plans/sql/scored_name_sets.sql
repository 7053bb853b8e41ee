-- Name scores within the labelled set, the logs, both labelled sets, and each arrival minute.
-- uses: bigram_model, logged_queries, second_labelled_set, topic_queries
WITH named AS (
    SELECT 'labelled' AS name_set, lower(name) AS name, false AS added FROM labelled_queries
    UNION ALL SELECT 'log', name, false FROM logged_queries
    UNION ALL SELECT 'minute ' || batch, name, false FROM topic_queries
    UNION ALL SELECT 'both', lower(name), false FROM labelled_queries
    UNION ALL SELECT 'both', lower(name), true FROM second_labelled_set
              WHERE id IS NOT NULL AND min IS NOT NULL
), counted AS (
    SELECT name_set, name, count(*) AS n_rows, count(*) FILTER (added) AS n_added
    FROM named WHERE name IS NOT NULL GROUP BY ALL
), factors AS (
    SELECT name, ln(coalesce(possibility, 1e-11)) AS factor
    FROM (SELECT name, unnest(range(1, length(name))) AS i FROM (SELECT DISTINCT name FROM counted))
    LEFT JOIN bigram_model ON pair = name[i] || ' ' || name[i + 1]
), products AS (
    SELECT name, product(sign(factor)) AS one_sign, sum(ln(abs(nullif(factor, 0)))) AS one_log
    FROM factors GROUP BY name
)
SELECT name_set, name, n_rows, n_added, pow(coalesce(one_sign, 0), n_rows)::INT AS sign,
       CASE WHEN sign != 0 THEN n_rows * one_log END AS log_magnitude,
       CASE WHEN log_magnitude >= ln(1e-300) THEN sign * exp(log_magnitude) ELSE 0 END AS raw_score,
       CASE WHEN sign = 1 THEN log_magnitude ELSE 0 END AS score
FROM counted LEFT JOIN products USING (name)
