WITH gaps AS (
    SELECT *, timestamp_parsed - lag(timestamp_parsed) OVER (PARTITION BY user_id ORDER BY timestamp_parsed) AS gap
    FROM $clean_payments
    WHERE timestamp_parsed IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY timestamp_parsed) AS session
    FROM gaps
)
SELECT user_id,
    min(timestamp_parsed) AS session_start,
    max(timestamp_parsed) AS session_end,
    count(*) AS transactions,
    sum(amount) AS total_spent,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    count(DISTINCT merchant) AS unique_merchants,
    count(DISTINCT device_id) AS unique_devices,
    first(merchant ORDER BY timestamp_parsed, record_id) AS first_merchant,
    last(merchant ORDER BY timestamp_parsed, record_id) AS last_merchant
FROM numbered
GROUP BY user_id, session
HAVING session_end <= $latest_event - INTERVAL 40 MINUTE
