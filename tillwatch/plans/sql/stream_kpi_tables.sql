WITH stored (kpi_table, wait, window_start, window_end, payments, amount, frauds, users) AS (
    SELECT 'merchant', 15, window_start, window_end, total_transactions, total_revenue, fraud_count, unique_customers
    FROM $merchant_metrics
    UNION ALL
    SELECT 'user', 60, window_start, window_end, transaction_count, total_spent, fraud_transactions,
        (user_id IS NOT NULL)::BIGINT
    FROM $user_metrics
    UNION ALL
    SELECT 'country', 30, window_start, window_end, transaction_volume, total_value, fraud_count, active_users
    FROM $country_metrics
    UNION ALL
    SELECT 'hourly_summary', 60, window_start, window_end, total_transactions, total_volume, fraud_transactions,
        total_users
    FROM $hourly_summary
)
SELECT kpi_table, window_start, window_end,
    count(*) AS group_count,
    sum(payments)::BIGINT AS transactions,
    sum(amount) AS total_amount,
    sum(frauds)::BIGINT AS fraud_count,
    sum(users)::BIGINT AS user_count
FROM stored
WHERE window_end <= $latest_event - to_minutes(wait)
GROUP BY ALL
