SELECT topic, msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER in_order - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    make_timestamp(epoch_us(msg_timestamp)) AS before_time,
    lead(before_time) OVER in_order AS after_time
FROM txn_messages
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
