SELECT record_id, transaction_id, user_id, device_id, timestamp_parsed,
    count(DISTINCT device_id) OVER (
        PARTITION BY user_id ORDER BY event_second RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW
    ) AS devices_30min,
    devices_30min > 1 AS is_multi_device
FROM $clean_payments
