-- uses: level_counts
SELECT * EXCLUDE (n_queries) FROM level_counts
