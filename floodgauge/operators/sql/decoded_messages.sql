-- Every message with its seven fields, its time if readable, and whether it passes the filter.
WITH fields AS (
    SELECT partition_no, offset_no, delivery_no, arrived_at,
           object IS NULL AS malformed,
           json_extract_string(object, 'ip') AS ip,
           json_extract_string(object, 'timestamp_iso') AS timestamp_iso,
           json_extract_string(object, 'original_time') AS original_time,
           json_extract_string(object, 'method') AS method,
           json_extract_string(object, 'url') AS url,
           CASE WHEN json_type(object, 'status') IN ('BIGINT', 'UBIGINT')
               THEN try_cast(json_extract_string(object, 'status') AS INT) END AS status,
           CASE WHEN json_type(object, 'delta_t') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN try_cast(json_extract_string(object, 'delta_t') AS DOUBLE) END AS delta_t
    FROM message_objects
)
SELECT *,
       try_cast(regexp_extract(
           timestamp_iso, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$'
       ) AS TIMESTAMP) AS event_time,
       coalesce(url NOT LIKE '%.png' AND url NOT LIKE '%.jpg', false) AS counted
FROM fields
