SELECT * EXCLUDE (transaction_date) FROM $payment_features WHERE is_fraud IS NOT NULL
