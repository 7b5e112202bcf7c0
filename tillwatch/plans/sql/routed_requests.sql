SELECT *,
    CASE WHEN version_header = 'v2' THEN 'v2' ELSE 'v1' END AS model_version,
    greatest(0, least(1, $raw_probability * CASE model_version WHEN 'v2' THEN 0.95 ELSE 1 END)) AS p
FROM (SELECT DISTINCT * FROM scoring_requests)
WHERE request_id NOT IN (SELECT request_id FROM $request_validation WHERE service = 'predict')
