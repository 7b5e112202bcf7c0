WITH favourites AS (
    SELECT user_id, payment_method AS favourite
    FROM $clean_payments
    WHERE payment_method IS NOT NULL
    GROUP BY user_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, payment_method) = 1
), suspicious AS (
    SELECT user_id, count(DISTINCT window_start) AS hour_count FROM $user_metrics WHERE is_suspicious GROUP BY user_id
)
SELECT user_id,
    count(*) AS transactions,
    sum(amount) AS total_spent,
    max(amount) AS largest_transaction,
    count(DISTINCT merchant) AS unique_merchants,
    count(DISTINCT device_id) AS unique_devices,
    any_value(favourite) AS top_payment_method,
    min(timestamp_parsed) AS first_seen,
    max(timestamp_parsed) AS last_seen,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    max(fraud_score) AS max_fraud_score,
    coalesce(any_value(hour_count), 0) AS suspicious_hours
FROM $scored_payments LEFT JOIN favourites USING (user_id) LEFT JOIN suspicious USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
