SELECT * EXCLUDE (device_id),
    CASE WHEN amount IS NULL OR amount <= 100 THEN 'low' WHEN amount <= 500 THEN 'medium' ELSE 'high' END
        AS amount_category,
    hour(transaction_timestamp)::INTEGER AS transaction_hour
FROM $stg_transactions
