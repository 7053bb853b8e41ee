-- uses: label_log_by_zone, score_log_names
SELECT min, id, sld, name, ln(count(*) OVER zone) AS gpm, ln(count(name) OVER zone) AS nsp,
       ln(count(src_ip) OVER zone) AS ipsp, ln(count(*) OVER (PARTITION BY min, src_ip)) AS ipc,
       length(name)::INT AS name_len, len(string_split(name, '.'))::INT AS name_lvl,
       regexp_full_match(thirdld, 'ns([1-9]|1[0-9]|20)')::DOUBLE AS is_ns,
       score, (sld != 'in-addr')::DOUBLE AS is_arpa, label
FROM label_log_by_zone JOIN score_log_names USING (name)
WINDOW zone AS (PARTITION BY min, sld)
