SELECT time_bucket(INTERVAL 10 MINUTE, timestamp_parsed) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    merchant, payment_method, country,
    count(*) AS transaction_count,
    sum(amount) AS total_amount,
    avg(amount) AS avg_amount,
    max(amount) AS max_amount,
    min(amount) AS min_amount,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (amount > 1000) AS high_value_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT device_id) AS unique_devices,
    100 * fraud_count / transaction_count AS fraud_rate
FROM $clean_payments
WHERE timestamp_parsed IS NOT NULL
GROUP BY window_start, merchant, payment_method, country
