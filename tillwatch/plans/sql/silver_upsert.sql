SELECT transaction_id, user_id, amount, amount_category, is_high_value, merchant, payment_method, location, city,
    country, device_id, is_fraud, timestamp_parsed, transaction_date, transaction_hour, transaction_day_of_week,
    is_weekend, record_id, make_timestamp(epoch_us(received_at)) AS received_at
FROM $clean_payments AS copies
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY copies.received_at DESC, record_id DESC) = 1
