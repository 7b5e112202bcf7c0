CASE
    WHEN fraud_score < 10 THEN 'MINIMAL'
    WHEN fraud_score < 25 THEN 'LOW'
    WHEN fraud_score < 50 THEN 'MEDIUM'
    WHEN fraud_score < 75 THEN 'HIGH'
    ELSE 'CRITICAL'
END
