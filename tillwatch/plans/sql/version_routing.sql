SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, model_version,
    count(*) AS requests,
    count(*) FILTER (version_header IS NULL) AS missing_header,
    count(*) FILTER (version_header NOT IN ('v1', 'v2')) AS unknown_header,
    requests / sum(requests) OVER (PARTITION BY request_date) AS traffic_share,
    count(*) FILTER (p > 0.5) AS flagged,
    flagged / requests AS flag_rate,
    avg(p) AS avg_probability
FROM $routed_requests
GROUP BY request_date, model_version
