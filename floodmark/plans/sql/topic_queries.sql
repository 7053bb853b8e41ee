-- The queries of the topic, with their position and arrival minute.
-- uses: unwrapped_records, parsed_lines
SELECT * EXCLUDE (line) FROM unwrapped_records JOIN parsed_lines USING (line)
