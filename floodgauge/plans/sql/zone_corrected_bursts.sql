WITH zoned AS (
    SELECT event_time, unnest([0, 2, 4, 6, 8]) AS back, coalesce(
        try_cast(zone.sign || zone.hh AS INT) * 60 + try_cast(zone.sign || zone.mm AS INT), 0
    ) AS offset_min
    FROM (
        SELECT *, regexp_extract(
            original_time, '^[^ ]* ([+-])(0\d|1[0-7])([0-5]\d)$', ['sign', 'hh', 'mm']
        ) AS zone
        FROM inspected_lines
        WHERE counted AND event_time IS NOT NULL
    )
), by_zone AS (
    SELECT time_bucket(INTERVAL 2 SECOND, event_time - to_minutes(offset_min)) - to_seconds(back)
               AS window_start,
           offset_min, count(*) AS requests
    FROM zoned
    GROUP BY ALL
)
SELECT window_start, sum(requests)::BIGINT AS request_count, count(*) AS zone_count,
       max(requests) AS largest_zone_count
FROM by_zone
GROUP BY window_start
HAVING request_count > 300
