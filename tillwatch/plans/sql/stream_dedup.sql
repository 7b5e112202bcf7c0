SELECT transaction_id, record_id, user_id, amount, merchant, payment_method, location, device_id, is_fraud,
    timestamp_parsed, make_timestamp(epoch_us(received_at)) AS received_at
FROM $clean_payments AS copies
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY copies.received_at, record_id) = 1
