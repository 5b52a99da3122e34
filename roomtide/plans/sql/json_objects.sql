-- Messages with their payload as `body` where that is a complete JSON object.
SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
FROM (SELECT message_id, timestamp AS arrived_at, decode(value) AS payload FROM $source)
