-- uses: stream_zone_stats, unwrapped_records
WITH flooded AS (
    SELECT *, batch - row_number() OVER (PARTITION BY sld ORDER BY batch) AS run
    FROM stream_zone_stats WHERE n_queries > 96 AND sld != 'in-addr'
)
SELECT sld, min(batch) AS first_batch, max(batch) AS last_batch,
       sum(f.n_queries)::BIGINT AS n_queries, max(f.n_queries) AS peak_queries,
       max(batch) = (SELECT max(batch) FROM unwrapped_records) AS is_open
FROM flooded f GROUP BY sld, run
