SELECT count(*) AS total_rows,
    count(*) FILTER (is_fraud IN (0, 1)) AS labelled_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    fraud_rows / nullif(labelled_rows, 0) AS fraud_rate,
    count(*) FILTER (is_complete AND is_fraud IN (0, 1)) AS usable_rows,
    count(*) FILTER (is_complete AND is_fraud = 1) AS usable_fraud_rows
FROM (
    SELECT is_fraud,
        isfinite(amount) AND isfinite(fraud_score) AND isfinite(device_age_days)
            AND transaction_hour::BIGINT + is_weekend + is_high_value + payment_method_code + user_tx_count IS NOT NULL
            AS is_complete
    FROM training_samples
)
