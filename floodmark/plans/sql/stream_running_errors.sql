-- uses: judged_topic_queries
WITH labelled AS (
    SELECT *, EXISTS (SELECT 1 FROM attacked_zones a WHERE a.sld = q.sld) AS is_attack
    FROM judged_topic_queries q
), cells AS (
    SELECT batch, count(*) FILTER (is_attack AND by_arrival) AS tp,
           count(*) FILTER (NOT is_attack AND NOT by_arrival) AS tn,
           count(*) FILTER (NOT is_attack AND by_arrival) AS fp,
           count(*) FILTER (is_attack AND NOT by_arrival) AS fn
    FROM labelled GROUP BY batch
)
SELECT *, sum(fn) OVER so_far / nullif(sum(fn + tp) OVER so_far, 0) AS running_fnr,
       sum(fp) OVER so_far / nullif(sum(fp + tn) OVER so_far, 0) AS running_fpr
FROM cells WINDOW so_far AS (ORDER BY batch)
