WITH judged AS (
    SELECT *, $passes_gate AS deploy
    FROM training_runs JOIN $classification_metrics USING (run_id)
    WHERE run_status = 'FINISHED'
)
SELECT run_id, model_name, "precision", recall, f1_score, deploy,
    CASE WHEN deploy THEN row_number() OVER (PARTITION BY deploy ORDER BY started_at, run_id)::INTEGER END
        AS model_version,
    deploy AND model_version = count(*) OVER (PARTITION BY deploy) AS is_current
FROM judged
