SELECT amount, transaction_hour, is_weekend::INTEGER AS is_weekend, blind_score AS fraud_score,
    is_fraud::INTEGER AS is_fraud
FROM $scored_payments
WHERE timestamp_parsed IS NOT NULL AND is_fraud IS NOT NULL
