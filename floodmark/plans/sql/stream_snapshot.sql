-- uses: stream_parse, unwrapped_records
SELECT * FROM stream_parse WHERE batch = (SELECT max(batch) FROM unwrapped_records)
