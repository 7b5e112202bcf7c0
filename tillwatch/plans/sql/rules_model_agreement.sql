SELECT $risk_level AS blind_risk_level,
    $raw_probability > 0.5 AS model_flag,
    count(*) AS transactions,
    sum(amount) AS total_amount,
    count(is_fraud) AS labelled,
    count(*) FILTER (is_fraud) AS frauds,
    frauds / nullif(labelled, 0) AS fraud_share
FROM (SELECT * REPLACE (blind_score AS fraud_score) FROM $scored_payments)
WHERE merchant IS NOT NULL
GROUP BY blind_risk_level, model_flag
