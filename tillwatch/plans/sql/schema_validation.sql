WITH fields AS (
    SELECT topic, msg_partition, msg_offset, body, place, field, json_type(body, field) AS found,
        CASE field
            WHEN 'user_id' THEN found IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body ->> field AS BIGINT) IS NOT NULL
            WHEN 'amount' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'is_fraud' THEN found = 'BOOLEAN'
            ELSE found = 'VARCHAR'
        END AS fits
    FROM $message_objects, unnest([
        'transaction_id', 'user_id', 'amount', 'merchant', 'timestamp', 'is_fraud', 'payment_method', 'location',
        'device_id'
    ]) WITH ORDINALITY AS required (field, place)
), faults AS (
    SELECT topic, msg_partition, msg_offset,
        count(body) = 0 AS is_broken,
        arg_min(field, place) FILTER (found <> 'NULL' AND NOT fits) AS mistyped,
        arg_min(field, place) FILTER (coalesce(found, 'NULL') = 'NULL') AS missing
    FROM fields
    GROUP BY ALL
)
SELECT topic, msg_partition, msg_offset,
    CASE
        WHEN is_broken THEN 'bad_json'
        WHEN mistyped IS NOT NULL THEN 'wrong_type'
        WHEN missing IS NOT NULL THEN 'missing_field'
        ELSE 'valid'
    END AS verdict,
    CASE WHEN NOT is_broken THEN coalesce(mistyped, missing) END AS bad_field
FROM faults
