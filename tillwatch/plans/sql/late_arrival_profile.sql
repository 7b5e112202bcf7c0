WITH payments AS (
    SELECT *,
        max(epoch_us(timestamp_parsed)) OVER (
            ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(timestamp_parsed) AS lateness
    FROM $clean_payments
    WHERE timestamp_parsed IS NOT NULL
), judged AS (
    SELECT *, lateness > delay_minutes::BIGINT * 60000000 AS is_late
    FROM (SELECT *, unnest([10, 15, 30, 60]) AS delay_minutes FROM payments)
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, delay_minutes,
    count(*) AS transactions,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(amount) FILTER (is_late), 0) AS late_amount,
    count(*) FILTER (is_late AND is_fraud) AS late_frauds,
    late_rows / transactions AS late_share
FROM judged
GROUP BY received_date, delay_minutes
