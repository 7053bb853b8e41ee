-- uses: listed_pairs
SELECT pair, count(*) AS n_occurrences, count(*) FILTER (list = 'common') AS n_added,
       count(*) / count(*) OVER () AS possibility
FROM listed_pairs GROUP BY pair
