-- The area under the curve by the rank-sum formula, with ties at their mean rank.
-- uses: feature_values
WITH ranked AS (
    SELECT feature, x, label,
           rank() OVER (PARTITION BY feature ORDER BY round(x, 6))
               + (count(*) OVER (PARTITION BY feature, round(x, 6)) - 1) / 2 AS mean_rank
    FROM feature_values WHERE source = 'labelled' AND label IS NOT NULL
)
SELECT feature, count(*) FILTER (label = 1) AS n_attack, count(*) FILTER (label = 0) AS n_benign,
       avg(x) FILTER (label = 1) AS mean_attack, avg(x) FILTER (label = 0) AS mean_benign,
       (sum(mean_rank) FILTER (label = 1) - n_attack * (n_attack + 1) / 2)
           / nullif(n_attack * n_benign, 0) AS auc
FROM ranked GROUP BY feature
