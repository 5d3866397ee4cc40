(
SELECT msg_offset, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM (SELECT msg_offset, try(decode(value)) AS payload FROM topic_messages)
)
