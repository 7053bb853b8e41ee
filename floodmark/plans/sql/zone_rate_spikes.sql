-- uses: zone_minute_rates
SELECT z.minute, z.sld, z.n_queries, coalesce(sum(b.n_queries), 0)::BIGINT AS n_before,
       z.n_queries / (nullif(n_before, 0) / 5) AS ratio
FROM zone_minute_rates z
LEFT JOIN zone_minute_rates b ON b.sld = z.sld AND b.minute BETWEEN z.minute - 5 AND z.minute - 1
WHERE z.n_queries >= 8 AND z.minute >= (SELECT min(min) + 5 FROM labelled_queries)
GROUP BY z.minute, z.sld, z.n_queries HAVING z.n_queries > n_before
