SELECT transaction_date, merchant, payment_method,
    count(*) AS transactions,
    sum(amount) AS total_revenue,
    count(*) FILTER (is_fraud) AS fraud_count,
    100 * transactions / sum(transactions) OVER merchant_day AS transaction_percentage,
    100 * total_revenue / sum(total_revenue) OVER merchant_day AS revenue_percentage
FROM $clean_payments
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, merchant, payment_method
WINDOW merchant_day AS (PARTITION BY transaction_date, merchant)
