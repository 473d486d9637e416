-- The counted messages of the topic with wrong clocks. Of a repeated field, the last one counts.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
           ) THEN text END AS object
    FROM (SELECT *, try(decode(payload)) AS text FROM drifting_messages)
), members AS (
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
), fields AS (
    SELECT partition_no, offset_no, delivery_no, arrived_at,
           texts[list_position(names, 'url')] AS url,
           try_cast(regexp_extract(
               texts[list_position(names, 'timestamp_iso')],
               '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$'
           ) AS TIMESTAMP) AS event_time
    FROM members
)
SELECT *, epoch_us(event_time) - epoch_us(arrived_at) AS ahead_us
FROM fields
WHERE url NOT LIKE '%.png' AND url NOT LIKE '%.jpg' AND event_time IS NOT NULL
