SELECT request_id, model_version, floor(1000 * p + 0.5) / 1000 AS fraud_probability, p > 0.5 AS is_fraud
FROM $routed_requests
