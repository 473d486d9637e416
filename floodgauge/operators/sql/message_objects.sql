-- Every message with its payload as JSON text, or null if that is not one well-formed object.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
