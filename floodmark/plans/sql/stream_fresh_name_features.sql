-- uses: stream_features, scored_name_sets
SELECT f.* REPLACE (s.score AS score)
FROM stream_features f JOIN scored_name_sets s ON s.name = f.name AND name_set = 'minute ' || batch
