WITH payments AS (
    SELECT *, coalesce(epoch_us(received_at) - epoch_us(timestamp_parsed) <= 600000000, false) AS in_time
    FROM $clean_payments
), counted AS (
    SELECT record_id, transaction_id, user_id, timestamp_parsed, in_time,
        CASE WHEN in_time THEN (
            SELECT count(*)
            FROM payments AS peer
            WHERE peer.in_time
                AND peer.user_id IS NOT DISTINCT FROM own.user_id
                AND peer.received_at <= own.received_at
                AND peer.event_second BETWEEN own.event_second - 1800 AND own.event_second
        ) END AS tx_count_30min
    FROM payments AS own
)
SELECT *, coalesce(tx_count_30min > 5, false) AS is_high_velocity FROM counted
