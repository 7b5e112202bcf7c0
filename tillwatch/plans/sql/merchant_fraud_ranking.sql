WITH merchants AS (
    SELECT transaction_date, merchant,
        count(*) AS transactions,
        sum(amount) AS total_revenue,
        count(*) FILTER (is_fraud) AS fraud_count,
        sum(amount) FILTER (is_fraud) AS fraud_amount,
        count(DISTINCT user_id) FILTER (is_fraud) AS affected_users,
        100 * fraud_count / transactions AS fraud_rate
    FROM $clean_payments
    WHERE transaction_date IS NOT NULL AND merchant IS NOT NULL
    GROUP BY transaction_date, merchant
)
SELECT transaction_date,
    row_number() OVER (PARTITION BY transaction_date ORDER BY fraud_count DESC, transactions, merchant)::INTEGER
        AS merchant_rank,
    * EXCLUDE (transaction_date)
FROM merchants
WHERE fraud_count > 0
QUALIFY merchant_rank <= 10
