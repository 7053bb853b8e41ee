-- uses: logged_queries, judged_logged_queries, tree_leaves
WITH first_half AS (
    SELECT log_file FROM log_lines GROUP BY log_file
    QUALIFY row_number() OVER (ORDER BY log_file) <= ceil(count(*) OVER () / 2)
), earlier AS (
    SELECT minute, sld, n_zone AS queries, count(*) AS flagged
    FROM (SELECT *, count(*) OVER (PARTITION BY minute, sld) AS n_zone
          FROM logged_queries JOIN first_half USING (log_file))
    JOIN tree_leaves
        ON n_zone BETWEEN min_rate AND max_rate AND length(name) BETWEEN min_length AND max_length
        AND len(string_split(name, '.')) <= max_depth AND (reverse_too OR sld != 'in-addr')
    GROUP BY ALL
), later AS (
    SELECT minute, sld, count(*) AS queries, count(*) FILTER (is_flagged) AS flagged
    FROM judged_logged_queries GROUP BY ALL
)
SELECT minute, sld, later.queries, later.flagged,
       CASE WHEN earlier.queries IS NULL THEN 'inserted'
            WHEN later.flagged = 0 THEN 'deleted'
            WHEN (later.queries, later.flagged) = (earlier.queries, earlier.flagged)
                THEN 'unchanged'
            ELSE 'updated' END AS change
FROM later LEFT JOIN earlier USING (minute, sld)
WHERE later.flagged > 0 OR earlier.flagged > 0
