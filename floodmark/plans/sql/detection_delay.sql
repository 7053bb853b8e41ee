-- uses: predict_recorded_tree
WITH minutes AS (
    SELECT sld, minute, count(*) AS n, count(*) FILTER (prediction = 1) AS caught,
           minute - row_number() OVER (PARTITION BY sld ORDER BY minute) AS run
    FROM predict_recorded_tree WHERE label = 1 GROUP BY sld, minute HAVING n >= 3
), so_far AS (
    SELECT *, sum(caught) OVER (PARTITION BY sld, run ORDER BY minute) AS caught_so_far FROM minutes
)
SELECT sld, min(minute) AS first_minute, max(minute) AS last_minute, sum(n)::BIGINT AS n_attack,
       sum(caught)::BIGINT AS n_caught,
       min(minute) FILTER (caught > 0) - first_minute AS delay_minutes,
       coalesce(sum(n) FILTER (caught_so_far = 0), 0)::BIGINT AS n_before
FROM so_far GROUP BY sld, run
