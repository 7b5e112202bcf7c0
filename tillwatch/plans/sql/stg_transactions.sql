SELECT transaction_id, user_id, amount, merchant, timestamp_parsed AS transaction_timestamp, is_fraud, payment_method,
    location, device_id
FROM $timed_payments
WHERE transaction_id IS NOT NULL
