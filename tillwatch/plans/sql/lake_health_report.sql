WITH raw_transactions AS $bronze_parse,
figures (table_name, parent, row_count, transactions, total_amount, latest_time) AS (
    SELECT 'bronze', 'messages', count(*), count(*), sum(amount), max(msg_timestamp) FROM raw_transactions
    UNION ALL
    SELECT 'silver', 'bronze', count(*), count(*), sum(amount), max(timestamp_parsed) FROM $clean_payments
    UNION ALL
    SELECT 'gold', 'silver', count(*), coalesce(sum(transaction_count), 0)::BIGINT, sum(total_amount), max(window_end)
    FROM $gold_metrics
    UNION ALL
    SELECT 'fraud_detection', 'silver', count(*), count(*), sum(amount), max(timestamp_parsed) FROM $fraud_detection
    UNION ALL
    SELECT 'messages', NULL, count(*), count(*), NULL, NULL FROM txn_messages
)
SELECT own.table_name, own.row_count, own.transactions, source.transactions - own.transactions AS dropped,
    own.total_amount, own.latest_time
FROM figures AS own JOIN figures AS source ON own.parent = source.table_name
