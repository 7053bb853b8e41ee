-- uses: logged_queries, bigram_model
SELECT sld, count(DISTINCT name) AS n_names, count(*) AS n_pairs,
       count(*) FILTER (pair IS NULL) AS n_unseen,
       avg(ln(coalesce(possibility, 1e-11))) AS mean_log_weight
FROM (SELECT *, unnest(range(1, length(name))) AS i
      FROM (SELECT DISTINCT sld, name FROM logged_queries))
LEFT JOIN bigram_model ON pair = name[i] || ' ' || name[i + 1]
GROUP BY sld
