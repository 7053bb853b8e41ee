-- uses: flooded_zones, judged_logged_queries
WITH runs AS (
    SELECT *, minute - row_number() OVER (PARTITION BY sld ORDER BY minute) AS run
    FROM flooded_zones
), episodes AS (
    SELECT sld, min(minute) AS first_minute, max(minute) AS last_minute,
           sum(queries)::BIGINT AS n_queries, sum(flagged)::BIGINT AS n_flagged,
           first(minute ORDER BY queries DESC, minute) AS peak_minute
    FROM runs GROUP BY sld, run
)
SELECT e.*, count(DISTINCT name) AS n_names, count(DISTINCT src_ip) AS n_ips
FROM episodes e JOIN judged_logged_queries q
    ON q.sld = e.sld AND minute BETWEEN first_minute AND last_minute AND is_flagged
GROUP BY ALL
