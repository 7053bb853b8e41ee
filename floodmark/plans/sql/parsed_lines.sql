-- The fields of every distinct well-formed line.
-- uses: checked_lines, name_levels
WITH stamped AS (
    SELECT line, t, try_strptime(t[1] || ' ' || t[2], '%d-%b-%Y %H:%M:%S.%g') AS ts,
           3600 * hour(ts) + 60 * minute(ts) + second(ts) AS clock
    FROM checked_lines WHERE reason IS NULL
)
SELECT line, t[2] || t[9] AS id, t[1] AS date, t[2] AS time,
       (60 * clock + millisecond(ts) % 1000)::DOUBLE AS msec, clock::DOUBLE AS sec,
       (clock // 60)::DOUBLE AS min,
       split_part(t[6], '#', 1) AS src_ip, split_part(t[6], '#', 2)::INT AS src_port,
       lower(t[7][2:-3]) AS infer_name, name, tld, sld, thirdld, fourthld, fifthld,
       t[10] AS ntype, t[11] AS qtype, t[12] AS param, lower(t[13][2:-2]) AS ns_ip, ts,
       floor(epoch(ts) / 60)::BIGINT AS minute
FROM stamped JOIN name_levels ON name = lower(t[9])
