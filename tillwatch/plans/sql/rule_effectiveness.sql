WITH judged AS (
    SELECT is_fraud, blind_score,
        unnest(['high_amount', 'crypto', 'risky_country', 'late_night', 'weekend', 'high_velocity']) AS "rule",
        unnest([amount_points, crypto_points, country_points, night_points, weekend_points, velocity_points]) AS points
    FROM $scored_payments
    WHERE is_fraud IS NOT NULL
)
SELECT "rule",
    count(*) FILTER (points > 0) AS hits,
    count(*) FILTER (points > 0 AND is_fraud) AS fraud_hits,
    count(*) FILTER (points > 0 AND is_fraud AND points = blind_score) AS sole_fraud_hits,
    coalesce(fraud_hits / nullif(hits, 0), 0) AS "precision",
    coalesce(fraud_hits / nullif(count(*) FILTER (is_fraud), 0), 0) AS recall,
    coalesce("precision" / nullif(avg(is_fraud::INTEGER), 0), 0) AS lift
FROM judged
GROUP BY "rule"
