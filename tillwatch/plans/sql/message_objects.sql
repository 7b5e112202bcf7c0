SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
FROM (SELECT *, try(decode(msg_value)) AS payload FROM txn_messages)
