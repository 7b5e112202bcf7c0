SELECT run_id, threshold_pct::INTEGER AS threshold_pct,
    count(*) FILTER (is_fraud = 1 AND probability > threshold_pct / 100) AS tp,
    count(*) FILTER (is_fraud = 0 AND probability > threshold_pct / 100) AS fp,
    count(*) FILTER (is_fraud = 1) - tp AS fn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    $passes_gate AS passes_gate
FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM $usable_scores)
GROUP BY run_id, threshold_pct
