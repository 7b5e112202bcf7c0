WITH facts AS $warehouse_build,
filled AS (
    UNPIVOT (
        SELECT count(COLUMNS(['transaction_id', 'user_id', 'amount', 'merchant', 'transaction_timestamp'])) FROM facts
    ) ON COLUMNS(*) INTO NAME column_name VALUE present
), results ("rule", column_name, checked, violations) AS (
    SELECT 'not_null', column_name, total, total - present FROM filled, (SELECT count(*) AS total FROM facts)
    UNION ALL
    SELECT 'unique', 'transaction_id', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM facts GROUP BY transaction_id)
    UNION ALL
    SELECT 'freshness', 'transaction_timestamp', 1, coalesce(
        (SELECT epoch_us(max(received_at)) FROM raw_transactions) - epoch_us(max(transaction_timestamp)) > 21600000000,
        true
    )::BIGINT
    FROM facts
)
SELECT *, violations = 0 AS passed FROM results
