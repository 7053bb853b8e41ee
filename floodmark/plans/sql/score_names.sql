-- uses: scored_name_sets
SELECT * EXCLUDE (name_set, n_added) FROM scored_name_sets WHERE name_set = 'labelled'
