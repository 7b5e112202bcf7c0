WITH payments AS (
    SELECT *,
        make_timestamp(epoch_us(received_at))::DATE AS delivery,
        time_bucket(INTERVAL 10 MINUTE, timestamp_parsed) AS window_start,
        window_start + INTERVAL 10 MINUTE AS window_end
    FROM $clean_payments
    WHERE timestamp_parsed IS NOT NULL
), deliveries AS (
    SELECT delivery,
        max(max(timestamp_parsed)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS closed_until
    FROM payments
    GROUP BY delivery
)
SELECT window_start, window_end,
    count(*) AS transaction_count,
    sum(amount) AS total_amount,
    count(*) FILTER (is_fraud) AS fraud_count
FROM payments JOIN deliveries USING (delivery)
WHERE (closed_until IS NULL OR window_end > closed_until) AND window_end <= $latest_event - INTERVAL 10 MINUTE
GROUP BY ALL
