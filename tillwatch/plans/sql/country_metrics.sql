SELECT time_bucket(INTERVAL 30 MINUTE, timestamp_parsed) AS window_start,
    window_start + INTERVAL 30 MINUTE AS window_end,
    country, city,
    count(*) AS transaction_volume,
    sum(amount) AS total_value,
    avg(amount) AS avg_transaction_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT merchant) AS active_merchants,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (amount >= 10000) AS enterprise_transactions,
    100 * fraud_count / transaction_volume AS fraud_percentage,
    100 * enterprise_transactions / transaction_volume AS enterprise_percentage,
    total_value / nullif(active_users, 0) AS avg_value_per_user
FROM $clean_payments
WHERE timestamp_parsed IS NOT NULL
GROUP BY window_start, country, city
