-- uses: predict_recorded_tree
WITH cells AS (
    SELECT count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           avg(label) AS attack_share
    FROM predict_recorded_tree
)
SELECT tp, tn, fp, fn, fn / nullif(fn + tp, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr,
       (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
       attack_share * tp / greatest(tp + fp, 1)
           + (1 - attack_share) * tn / greatest(tn + fn, 1) AS weighted_precision,
       attack_share * tp / greatest(tp + fn, 1)
           + (1 - attack_share) * tn / greatest(tn + fp, 1) AS weighted_recall
FROM cells
