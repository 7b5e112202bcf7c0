WITH queued AS (
    SELECT *,
        CASE WHEN merchant IS NOT NULL THEN floor(1000 * least($raw_probability, 1) + 0.5) / 1000 END
            AS fraud_probability
    FROM $scored_payments
    WHERE timestamp_parsed IS NOT NULL AND fraud_score >= 50
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fraud_score DESC, record_id) = 1
)
SELECT transaction_id, record_id, transaction_date,
    row_number() OVER (PARTITION BY transaction_date ORDER BY fraud_score DESC, amount DESC, record_id) AS queue_rank,
    amount, fraud_score, risk_level, fraud_probability, $explanation AS explanation
FROM queued
