SELECT *,
    CASE WHEN regexp_full_match(
        trim("timestamp", ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
    ) THEN
        CASE WHEN regexp_matches("timestamp", ':.*[Z+-]')
            THEN make_timestamp(epoch_us(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ)))
            ELSE TRY_CAST(trim("timestamp") AS TIMESTAMP)
        END
    END AS timestamp_parsed
FROM raw_transactions
