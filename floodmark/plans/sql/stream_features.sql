-- uses: topic_queries, score_log_names
SELECT shard, record_offset, batch, id, sld, name, src_ip, ln(count(*) OVER zone) AS gpm,
       ln(count(name) OVER zone) AS nsp, ln(count(src_ip) OVER zone) AS ipsp,
       ln(count(*) OVER (PARTITION BY batch, src_ip)) AS ipc,
       length(name)::INT AS name_len, len(string_split(name, '.'))::INT AS name_lvl,
       regexp_full_match(thirdld, 'ns([1-9]|1[0-9]|20)')::DOUBLE AS is_ns,
       coalesce(score, 0) AS score, (sld != 'in-addr')::DOUBLE AS is_arpa,
       (EXISTS (SELECT 1 FROM attacked_zones a WHERE a.sld = q.sld))::DOUBLE AS label
FROM topic_queries q LEFT JOIN score_log_names USING (name)
WINDOW zone AS (PARTITION BY batch, sld)
