WITH payments AS $timed_payments,
filled AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (record_id, received_at))) FROM raw_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE present
), results ("rule", column_name, checked, violations) AS (
    SELECT 'not_null', column_name, total, total - present FROM filled, (SELECT count(*) AS total FROM payments)
    UNION ALL
    SELECT 'unique', 'transaction_id', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM payments WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
    UNION ALL
    SELECT 'positive', 'amount', count(amount), count(*) FILTER (NOT isfinite(amount) OR amount <= 0) FROM payments
    UNION ALL
    SELECT 'readable', 'timestamp', count("timestamp"), count("timestamp") - count(timestamp_parsed) FROM payments
    UNION ALL
    SELECT 'freshness', 'timestamp', 1,
        coalesce(epoch_us(max(received_at)) - epoch_us(max(timestamp_parsed)) > 21600000000, true)::BIGINT
    FROM payments
)
SELECT *, violations = 0 AS passed FROM results
