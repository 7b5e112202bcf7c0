SELECT record_id, transaction_id,
    CAST(
        CASE WHEN is_fraud THEN 1.0 WHEN amount > 1000 THEN 0.7 WHEN payment_method = 'crypto' THEN 0.5 ELSE 0.1 END
        AS DOUBLE
    ) AS fraud_score
FROM $clean_payments
