SELECT date_trunc('hour', timestamp_parsed) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    user_id, country,
    count(*) AS transaction_count,
    sum(amount) AS total_spent,
    avg(amount) AS avg_amount_per_transaction,
    count(DISTINCT merchant) AS unique_merchants,
    count(DISTINCT payment_method) AS unique_payment_methods,
    count(DISTINCT device_id) AS unique_devices_used,
    max(amount) AS largest_transaction,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    count(*) FILTER (is_weekend) AS weekend_transactions,
    unique_devices_used > 3 OR fraud_transactions > 0 OR transaction_count > 20 AS is_suspicious,
    weekend_transactions / transaction_count AS weekend_ratio
FROM $clean_payments
WHERE timestamp_parsed IS NOT NULL
GROUP BY window_start, user_id, country
