WITH cited AS (SELECT * FROM $vector_topk JOIN $valid_explain_requests USING (request_id))
SELECT doc_id,
    coalesce(len(doc_vector) = 64 AND len([x FOR x IN doc_vector IF isfinite(x)]) = 64, false) AS is_indexed,
    count(request_id) AS citations,
    count(*) FILTER (hit_rank = 1) AS first_citations,
    count(*) FILTER (fraud_probability > 0.7) AS high_risk_citations,
    avg(score) AS avg_score
FROM knowledge_docs LEFT JOIN cited USING (doc_id)
GROUP BY doc_id, doc_vector
