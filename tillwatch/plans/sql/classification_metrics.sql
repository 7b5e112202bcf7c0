SELECT run_id,
    count(*) FILTER (is_fraud = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_fraud = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_fraud = 0 AND prediction = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM $usable_scores
GROUP BY run_id
