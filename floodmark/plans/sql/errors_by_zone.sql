-- uses: predict_recorded_tree
WITH judged AS (
    SELECT *, count_if(label != prediction) OVER (PARTITION BY sld, name) AS name_errors
    FROM predict_recorded_tree WHERE label IS NOT NULL
)
SELECT sld, count(*) AS n_rows, count(*) FILTER (prediction > label) AS fp,
       count(*) FILTER (prediction < label) AS fn, (fp + fn) / n_rows AS error_rate,
       first(name ORDER BY name_errors DESC, name) AS top_wrong_name
FROM judged GROUP BY sld HAVING fp + fn > 0
