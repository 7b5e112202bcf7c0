WITH judged (service, request_id, requested_at, bad_fields) AS (
    SELECT 'predict', request_id, requested_at, concat_ws(
        ',',
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN isfinite(amount) IS NOT TRUE THEN 'amount' END,
        CASE WHEN merchant IS NULL THEN 'merchant' END,
        CASE WHEN payment_method IS NULL THEN 'payment_method' END,
        CASE WHEN location IS NULL THEN 'location' END
    )
    FROM scoring_requests
    UNION
    SELECT 'explain', request_id, requested_at, concat_ws(
        ',',
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN isfinite(fraud_probability) IS NOT TRUE THEN 'fraud_probability' END,
        CASE WHEN isfinite(amount) IS NOT TRUE THEN 'amount' END,
        CASE WHEN merchant IS NULL THEN 'merchant' END,
        CASE WHEN features IS NULL THEN 'features' END
    )
    FROM explain_requests
)
SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM judged WHERE bad_fields <> ''
