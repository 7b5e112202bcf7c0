WITH children (child_table, key_column, parent_table, "key", is_known) AS (
    SELECT 'explain_requests', 'transaction_id', 'raw_transactions', transaction_id,
        transaction_id IN (SELECT transaction_id FROM raw_transactions WHERE transaction_id IS NOT NULL)
    FROM explain_requests
    UNION ALL
    SELECT 'scoring_requests', 'user_id', 'raw_transactions', user_id::VARCHAR,
        user_id IN (SELECT user_id FROM raw_transactions WHERE user_id IS NOT NULL)
    FROM scoring_requests
    UNION ALL
    SELECT 'holdout_scores', 'run_id', 'training_runs', run_id::VARCHAR, run_id IN (SELECT run_id FROM training_runs)
    FROM holdout_scores
)
SELECT child_table, key_column, parent_table,
    count("key") AS checked,
    count("key") FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT "key") FILTER (NOT is_known) AS orphan_keys,
    orphan_rows = 0 AS passed
FROM children
GROUP BY child_table, key_column, parent_table
