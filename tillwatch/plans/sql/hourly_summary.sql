SELECT date_trunc('hour', timestamp_parsed) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS total_transactions,
    sum(amount) AS total_volume,
    avg(amount) AS avg_transaction_value,
    count(DISTINCT user_id) AS total_users,
    count(DISTINCT merchant) AS total_merchants,
    count(DISTINCT device_id) AS total_devices,
    count(DISTINCT country) AS countries_active,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    count(*) FILTER (amount > 1000) AS high_value_transactions,
    count(*) FILTER (payment_method = 'credit_card') AS credit_card_tx,
    count(*) FILTER (payment_method = 'debit_card') AS debit_card_tx,
    count(*) FILTER (payment_method = 'crypto') AS crypto_tx,
    count(*) FILTER (payment_method = 'bank_transfer') AS bank_transfer_tx,
    100 * fraud_transactions / total_transactions AS platform_fraud_rate,
    100 * high_value_transactions / total_transactions AS high_value_rate,
    total_transactions / nullif(total_users, 0) AS avg_transactions_per_user,
    100 * credit_card_tx / total_transactions AS credit_card_percentage
FROM $clean_payments
WHERE timestamp_parsed IS NOT NULL
GROUP BY window_start
