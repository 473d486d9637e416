WITH members AS (
    SELECT arrived_at, field_name,
           json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM message_objects)
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       CASE WHEN field_name IN ('status', 'delta_t') THEN json_type IN ('number', 'null')
            WHEN field_name IN ('ip', 'timestamp_iso', 'original_time', 'method', 'url')
                THEN json_type IN ('string', 'null')
            ELSE false END AS expected
FROM members
GROUP BY field_name, json_type
