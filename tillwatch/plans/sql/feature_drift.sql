WITH usable AS (
    SELECT COLUMNS(* EXCLUDE (sample_id, is_fraud))::DOUBLE
    FROM training_samples
    WHERE is_fraud IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (sample_id, is_fraud))::DOUBLE)
), baseline AS (
    UNPIVOT usable ON COLUMNS(*) INTO NAME feature VALUE value
), weekly AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start,
        COLUMNS(* EXCLUDE (record_id, transaction_id, is_fraud, transaction_date))::DOUBLE
    FROM $payment_features
), live AS (
    UNPIVOT weekly ON COLUMNS(* EXCLUDE (week_start)) INTO NAME feature VALUE value
), cuts AS (
    SELECT feature, sorted[(tenth * len(sorted) + 9) // 10] AS upper
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM baseline GROUP BY feature), range(1, 10) AS _(tenth)
    UNION
    SELECT feature, 'inf'::DOUBLE FROM baseline
), bins AS (
    SELECT *, lag(upper, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY upper) AS lower FROM cuts
), expected AS (
    SELECT feature, upper, avg(value) AS mean, greatest(avg((value > lower AND value <= upper)::INT), 0.0001) AS share
    FROM bins JOIN baseline USING (feature)
    GROUP BY ALL
), found AS (
    SELECT week_start, feature, upper, count(*) AS transactions, avg(value) AS mean,
        greatest(avg((value > lower AND value <= upper)::INT), 0.0001) AS share
    FROM bins JOIN live USING (feature)
    GROUP BY ALL
)
SELECT week_start, feature, transactions, min(expected.mean) AS baseline_mean, min(found.mean) AS live_mean,
    sum((found.share - expected.share) * ln(found.share / expected.share)) AS psi
FROM found JOIN expected USING (feature, upper)
GROUP BY ALL
