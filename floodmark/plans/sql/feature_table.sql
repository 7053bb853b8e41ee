-- uses: score_names
SELECT min, id, sld, q.name,
       CASE WHEN sld IS NOT NULL THEN ln(count(*) OVER zone) END AS gpm,
       CASE WHEN sld IS NOT NULL THEN ln(nullif(count(q.name) OVER zone, 0)) END AS nsp,
       CASE WHEN sld IS NOT NULL THEN ln(nullif(count(src_ip) OVER zone, 0)) END AS ipsp,
       CASE WHEN src_ip IS NOT NULL THEN ln(count(*) OVER (PARTITION BY min, src_ip)) END AS ipc,
       length(q.name)::INT AS name_len, len(string_split(q.name, '.'))::INT AS name_lvl,
       coalesce(regexp_full_match(thirdld, 'ns([1-9]|1[0-9]|20)'), false)::DOUBLE AS is_ns,
       coalesce(score, 0) AS score, (sld IS DISTINCT FROM 'in-addr')::DOUBLE AS is_arpa, label
FROM labelled_queries q LEFT JOIN score_names s ON s.name = lower(q.name)
WINDOW zone AS (PARTITION BY min, sld)
