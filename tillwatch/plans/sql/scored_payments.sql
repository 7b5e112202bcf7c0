WITH points AS (
    SELECT *,
        CASE WHEN is_fraud THEN 50 ELSE 0 END AS label_points,
        CASE WHEN amount > 5000 THEN 30 ELSE 0 END AS amount_points,
        CASE WHEN payment_method = 'crypto' THEN 20 ELSE 0 END AS crypto_points,
        CASE WHEN country IN ('Nigeria', 'Russia', 'China') THEN 15 ELSE 0 END AS country_points,
        CASE WHEN transaction_hour IN (23, 0, 1, 2, 3, 4, 5) THEN 10 ELSE 0 END AS night_points,
        CASE WHEN is_weekend THEN 5 ELSE 0 END AS weekend_points,
        count(*) OVER (PARTITION BY user_id ORDER BY event_second RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW)
            AS tx_count_30min
    FROM $clean_payments
)
SELECT *,
    tx_count_30min > 5 AS is_high_velocity,
    CASE WHEN is_high_velocity THEN 25 ELSE 0 END AS velocity_points,
    amount_points + crypto_points + country_points + night_points + weekend_points + velocity_points AS blind_score,
    blind_score + label_points AS fraud_score,
    $risk_level AS risk_level
FROM points
