-- Every stored event with its time, if readable, and whether it passes the image filter.
SELECT *,
       try_cast(regexp_extract(
           timestamp_iso, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$'
       ) AS TIMESTAMP) AS event_time,
       coalesce(url NOT LIKE '%.png' AND url NOT LIKE '%.jpg', false) AS counted,
       regexp_extract(url, '^[^?#]*') AS path
FROM request_events
