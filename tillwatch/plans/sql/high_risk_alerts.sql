SELECT transaction_id, user_id, amount, merchant, timestamp_parsed, fraud_score, risk_level, tx_count_30min
FROM $stream_fraud_detection
WHERE risk_level IN ('HIGH', 'CRITICAL')
