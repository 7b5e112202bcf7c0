SELECT window_start, window_end, user_id, country, transaction_count, total_spent, unique_devices_used,
    fraud_transactions,
    unique_devices_used > 3 AS many_devices,
    fraud_transactions > 0 AS known_fraud,
    transaction_count > 20 AS many_transactions
FROM $user_metrics
WHERE is_suspicious AND window_end <= $latest_event - INTERVAL 1 HOUR
