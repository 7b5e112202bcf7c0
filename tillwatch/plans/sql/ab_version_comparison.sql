WITH replayed AS (
    SELECT is_fraud, $raw_probability > 0.5 AS v1, $raw_probability * 0.95 > 0.5 AS v2
    FROM $clean_payments
    WHERE merchant IS NOT NULL AND is_fraud IS NOT NULL
)
SELECT model_version,
    count(*) AS transactions,
    count(*) FILTER (is_fraud AND flagged) AS tp,
    count(*) FILTER (NOT is_fraud AND flagged) AS fp,
    count(*) FILTER (is_fraud AND NOT flagged) AS fn,
    count(*) FILTER (NOT is_fraud AND NOT flagged) AS tn,
    (tp + tn) / transactions AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (tp + fp) / transactions AS flag_rate,
    count(*) FILTER (flagged AND v1 <> v2) AS flagged_alone
FROM (SELECT *, unnest(['v1', 'v2']) AS model_version, unnest([v1, v2]) AS flagged FROM replayed)
GROUP BY model_version
