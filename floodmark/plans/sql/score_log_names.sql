-- uses: scored_name_sets
SELECT * EXCLUDE (name_set, n_added, raw_score) FROM scored_name_sets WHERE name_set = 'log'
