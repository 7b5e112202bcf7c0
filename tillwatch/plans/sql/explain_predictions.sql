WITH sources AS (
    SELECT request_id, list(doc_id ORDER BY hit_rank) AS ids, least(avg(score) / 10, 1) AS confidence
    FROM $vector_topk
    GROUP BY request_id
)
SELECT request_id, transaction_id, $explanation AS explanation,
    ids[1] AS source_1, ids[2] AS source_2, ids[3] AS source_3, confidence
FROM $valid_explain_requests LEFT JOIN sources USING (request_id)
