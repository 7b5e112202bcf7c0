WITH rescored AS (
    SELECT * REPLACE (
        fraud_score - CASE WHEN timestamp_parsed IS NULL AND is_high_velocity THEN 25 ELSE 0 END AS fraud_score,
        is_high_velocity AND timestamp_parsed IS NOT NULL AS is_high_velocity,
        CASE WHEN timestamp_parsed IS NOT NULL THEN tx_count_30min END AS tx_count_30min
    )
    FROM $fraud_detection
)
SELECT * REPLACE ($risk_level AS risk_level, fraud_score >= 50 AS requires_review) FROM rescored
