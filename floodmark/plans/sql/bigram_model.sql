-- uses: listed_pairs
SELECT pair, count(*) AS n_occurrences, count(*) / count(*) OVER () AS possibility
FROM listed_pairs WHERE list = 'known' GROUP BY pair
