-- uses: zone_minute_rates
WITH RECURSIVE passes AS (
    SELECT sld, count(*) AS n_minutes, list(n_queries::HUGEINT) AS kept, 0 AS n_rounds
    FROM zone_minute_rates GROUP BY sld
    UNION ALL
    SELECT sld, n_minutes, rest, n_rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF n * x <= total
                   OR (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)]
                  AS rest
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                     list_sum([x * x FOR x IN kept]) AS squares FROM passes)
    )
    WHERE len(rest) < n
)
SELECT sld, n_minutes, len(kept) AS n_kept, n_rounds, list_avg(kept) AS baseline,
       list_max(kept)::BIGINT AS max_kept
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sld)
