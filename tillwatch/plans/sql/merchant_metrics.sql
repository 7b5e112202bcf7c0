SELECT time_bucket(INTERVAL 5 MINUTE, timestamp_parsed) - to_minutes(shift) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    merchant, payment_method,
    count(*) AS total_transactions,
    sum(amount) AS total_revenue,
    avg(amount) AS avg_transaction_value,
    max(amount) AS max_transaction,
    min(amount) AS min_transaction,
    stddev_samp(amount) AS amount_stddev,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(DISTINCT user_id) AS unique_customers,
    count(DISTINCT device_id) AS unique_devices,
    count(*) FILTER (amount > 1000) AS high_value_count,
    100 * fraud_count / total_transactions AS fraud_rate,
    100 * high_value_count / total_transactions AS high_value_rate,
    unique_devices / nullif(unique_customers, 0) AS avg_devices_per_user
FROM (SELECT *, unnest([0, 5, 10]) AS shift FROM $clean_payments)
WHERE timestamp_parsed IS NOT NULL
GROUP BY window_start, merchant, payment_method
