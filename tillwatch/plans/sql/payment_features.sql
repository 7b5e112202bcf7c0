SELECT record_id, transaction_id, amount, transaction_hour,
    is_weekend::INTEGER AS is_weekend,
    is_high_value::INTEGER AS is_high_value,
    blind_score AS fraud_score,
    coalesce(list_position(['credit_card', 'debit_card', 'crypto', 'bank_transfer'], payment_method) - 1, 4)
        AS payment_method_code,
    count(*) OVER (PARTITION BY user_id ORDER BY event_second) AS user_tx_count,
    (event_second - min(event_second) OVER (PARTITION BY device_id)) / 86400 AS device_age_days,
    is_fraud::INTEGER AS is_fraud,
    transaction_date
FROM $scored_payments
WHERE timestamp_parsed IS NOT NULL
QUALIFY user_id IS NOT NULL AND device_id IS NOT NULL
