SELECT *,
    CAST(timestamp_parsed AS DATE) AS transaction_date,
    CAST(hour(timestamp_parsed) AS INTEGER) AS transaction_hour,
    CAST(dayofweek(timestamp_parsed) + 1 AS INTEGER) AS transaction_day_of_week,
    coalesce(isodow(timestamp_parsed) >= 6, false) AS is_weekend,
    CAST(epoch(date_trunc('second', timestamp_parsed)) AS BIGINT) AS event_second,
    amount > 1000 AS is_high_value,
    CASE
        WHEN amount < 10 THEN 'micro'
        WHEN amount < 100 THEN 'small'
        WHEN amount < 1000 THEN 'medium'
        WHEN amount < 10000 THEN 'large'
        ELSE 'enterprise'
    END AS amount_category,
    string_split(location, ', ')[1] AS city,
    string_split(location, ', ')[2] AS country
FROM $timed_payments
WHERE transaction_id IS NOT NULL AND isfinite(amount) AND amount > 0
