SELECT topic, msg_partition, msg_offset,
    make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
    decode(msg_key) AS msg_key,
    body ->> 'transaction_id' AS transaction_id,
    CASE WHEN json_type(body, 'user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> 'user_id' AS BIGINT) END
        AS user_id,
    CASE WHEN json_type(body, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(body ->> 'amount' AS DOUBLE) END
        AS amount,
    body ->> 'merchant' AS merchant,
    body ->> 'timestamp' AS "timestamp",
    CASE WHEN json_type(body, 'is_fraud') = 'BOOLEAN' THEN CAST(body ->> 'is_fraud' AS BOOLEAN) END AS is_fraud,
    body ->> 'payment_method' AS payment_method,
    body ->> 'location' AS location,
    body ->> 'device_id' AS device_id
FROM $message_objects
