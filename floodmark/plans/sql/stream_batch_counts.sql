-- uses: unwrapped_records, checked_lines
SELECT batch, count(*) AS n_records, count(*) FILTER (line IS NULL) AS n_bad_envelopes,
       count(reason) AS n_bad_lines, count(line) FILTER (reason IS NULL) AS n_queries
FROM unwrapped_records LEFT JOIN checked_lines USING (line) GROUP BY batch
