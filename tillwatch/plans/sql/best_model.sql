SELECT round_date, run_id, model_name, f1_score, count(*) OVER (PARTITION BY round_date) AS candidates
FROM training_runs JOIN $classification_metrics USING (run_id)
WHERE run_status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY round_date ORDER BY f1_score DESC, started_at, run_id) = 1
