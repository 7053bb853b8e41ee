-- uses: feature_values
WITH shares AS (
    SELECT feature, source, x,
           count_if(source = 'labelled') OVER up_to / count_if(source = 'labelled') OVER whole
               - count_if(source = 'log') OVER up_to / count_if(source = 'log') OVER whole AS gap
    FROM feature_values
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(x, 6))
)
SELECT feature, count(*) FILTER (source = 'labelled') AS n_labelled,
       count(*) FILTER (source = 'log') AS n_log,
       avg(x) FILTER (source = 'labelled') AS mean_labelled,
       avg(x) FILTER (source = 'log') AS mean_log, max(abs(gap)) AS max_gap
FROM shares GROUP BY feature
