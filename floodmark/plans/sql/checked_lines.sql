-- Every distinct line of the logs and the topic, with its tokens and the first check it fails.
-- uses: unwrapped_records
WITH lines AS (
    SELECT value AS line FROM log_lines
    UNION
    SELECT line FROM unwrapped_records WHERE line IS NOT NULL
)
SELECT line,
       string_split(rtrim(line, ' '), ' ') AS t,
       CASE
           WHEN len(t) != 13 OR list_contains(t, '') THEN 'tokens'
           WHEN strftime(try_strptime(t[1] || ' ' || t[2], '%d-%b-%Y %H:%M:%S.%g'),
                         '%d-%b-%Y %H:%M:%S.%g') IS DISTINCT FROM t[1] || ' ' || t[2] THEN 'time'
           WHEN NOT regexp_full_match(t[6], '[^#]+#[0-9]{1,9}') THEN 'endpoint'
       END AS reason
FROM lines
