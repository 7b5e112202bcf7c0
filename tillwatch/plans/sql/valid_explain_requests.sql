SELECT *
FROM explain_requests
WHERE request_id NOT IN (SELECT request_id FROM $request_validation WHERE service = 'explain')
