-- This statement does not cover commas inside quoted fields.
WITH lines AS (
    SELECT file_id, line_no, [trim(field, ' "') FOR field IN string_split(line_text, ',')] AS fields
    FROM training_csv_lines
), headers AS (
    SELECT file_id, fields AS header
    FROM lines
    WHERE line_no = 1 AND list_sort([
        field FOR field IN fields IF field IN ('amount', 'transaction_hour', 'is_weekend', 'fraud_score', 'is_fraud')
    ]) = ['amount', 'fraud_score', 'is_fraud', 'is_weekend', 'transaction_hour']
), texts AS (
    SELECT file_id, line_no,
        fields[list_position(header, 'amount')] AS amount_text,
        fields[list_position(header, 'transaction_hour')] AS hour_text,
        lower(fields[list_position(header, 'is_weekend')]) AS weekend_text,
        fields[list_position(header, 'fraud_score')] AS score_text,
        lower(fields[list_position(header, 'is_fraud')]) AS label_text
    FROM lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(header)
)
SELECT file_id, line_no,
    TRY_CAST(amount_text AS DOUBLE) AS amount,
    TRY_CAST(hour_text AS INTEGER) AS transaction_hour,
    (weekend_text IN ('1', 'true'))::INTEGER AS is_weekend,
    TRY_CAST(score_text AS DOUBLE) AS fraud_score,
    (label_text IN ('1', 'true'))::INTEGER AS is_fraud
FROM texts
WHERE isfinite(amount) AND isfinite(fraud_score)
    AND regexp_full_match(hour_text, '\d+') AND transaction_hour < 24
    AND weekend_text IN ('0', '1', 'false', 'true') AND label_text IN ('0', '1', 'false', 'true')
