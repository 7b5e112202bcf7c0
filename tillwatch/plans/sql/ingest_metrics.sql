SELECT date_trunc('minute', make_timestamp(epoch_us(fetched_at))) AS window_start, topic, msg_partition,
    count(*) AS record_count,
    count(*) / 60 AS records_per_second,
    avg(epoch_us(fetched_at) - epoch_us(msg_timestamp)) / 1e6 AS avg_lag_seconds,
    max(epoch_us(fetched_at) - epoch_us(msg_timestamp)) / 1e6 AS max_lag_seconds
FROM txn_messages
GROUP BY ALL
