-- The metrics rows with a readable end, with their count as a whole number.
SELECT *
FROM (
    SELECT run_id, batch_id,
           try_cast(regexp_extract(
               window_end, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$'
           ) AS TIMESTAMP) AS window_end,
           coalesce(try_cast(regexp_extract(hits, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT), 0)
               AS request_count
    FROM window_metrics
)
WHERE window_end IS NOT NULL
