-- uses: zone_minute_rates
SELECT minute,
       (row_number() OVER (PARTITION BY minute ORDER BY n_queries DESC, sld))::INT AS position,
       sld, n_queries, n_queries / sum(n_queries) OVER (PARTITION BY minute) AS share
FROM zone_minute_rates QUALIFY position <= 10
