SELECT threshold::INTEGER AS threshold,
    count(*) FILTER (blind_score >= threshold) AS reviewed,
    count(*) FILTER (blind_score >= threshold AND is_fraud) AS frauds_caught,
    coalesce(sum(amount) FILTER (blind_score >= threshold AND is_fraud), 0) AS fraud_amount_caught,
    reviewed / count(*) AS review_share,
    coalesce(frauds_caught / nullif(reviewed, 0), 0) AS "precision",
    coalesce(frauds_caught / nullif(count(*) FILTER (is_fraud), 0), 0) AS recall
FROM (SELECT *, unnest(range(0, 110, 5)) AS threshold FROM $scored_payments WHERE is_fraud IS NOT NULL)
GROUP BY threshold
