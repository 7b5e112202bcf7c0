SELECT DISTINCT *, (probability > 0.5)::INTEGER AS prediction
FROM holdout_scores
WHERE is_fraud IN (0, 1) AND probability BETWEEN 0 AND 1
