SELECT transaction_id, user_id, amount, amount_category, is_high_value, merchant, payment_method, location, city,
    country, device_id, is_fraud, timestamp_parsed, transaction_date, transaction_hour, transaction_day_of_week,
    is_weekend
FROM $clean_payments
