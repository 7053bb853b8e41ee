-- The comma-separated labelled lines as typed rows.
WITH fields AS (
    SELECT string_split(value, ',') AS f FROM labelled_lines WHERE trim(value, ' ') != ''
)
SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') THEN f[2]::DOUBLE END AS min,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS sec,
       f[4] AS name, f[5] AS thirdld, f[6] AS sld, f[7] AS tld, f[8] AS src_ip,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?') THEN f[9]::DOUBLE END AS label
FROM fields
