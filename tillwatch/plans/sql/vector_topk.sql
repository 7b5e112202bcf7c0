WITH requests AS MATERIALIZED (
    SELECT * FROM explain_requests WHERE len(query_vector) = 64 AND len([x FOR x IN query_vector IF isfinite(x)]) = 64
), notes AS MATERIALIZED (
    SELECT * FROM knowledge_docs WHERE len(doc_vector) = 64 AND len([x FOR x IN doc_vector IF isfinite(x)]) = 64
), pairs AS (
    SELECT request_id, doc_id, list_dot_product(query_vector::DOUBLE[], doc_vector::DOUBLE[]) AS score
    FROM requests, notes
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id)::INTEGER AS hit_rank,
    doc_id, score
FROM pairs
QUALIFY hit_rank <= 3
