WITH classes AS (
    SELECT run_id, class::VARCHAR AS entry,
        coalesce(avg((is_fraud = class)::INTEGER) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INTEGER) FILTER (is_fraud = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
        count(*) FILTER (is_fraud = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM $usable_scores)
    WHERE class IN (is_fraud, prediction)
    GROUP BY run_id, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes
GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY run_id
