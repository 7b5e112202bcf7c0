SELECT record_id, transaction_id, label_points, amount_points, crypto_points, country_points, night_points,
    weekend_points, fraud_score - velocity_points AS fraud_score
FROM $scored_payments
