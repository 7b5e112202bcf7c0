WITH late AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, timestamp_parsed) AS window_start, merchant, payment_method, country,
        count(*) AS late_count
    FROM $clean_payments
    WHERE make_timestamp(epoch_us(received_at)) > window_start + INTERVAL 20 MINUTE
    GROUP BY ALL
)
SELECT gold.*, late_count, CASE WHEN late_count < transaction_count THEN 'update' ELSE 'insert' END AS "action"
FROM $gold_metrics AS gold
JOIN late ON gold.window_start = late.window_start
    AND gold.merchant IS NOT DISTINCT FROM late.merchant
    AND gold.payment_method IS NOT DISTINCT FROM late.payment_method
    AND gold.country IS NOT DISTINCT FROM late.country
