-- uses: scored_name_sets
SELECT * EXCLUDE (name_set, raw_score) FROM scored_name_sets WHERE name_set = 'both'
