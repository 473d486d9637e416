WITH busy AS (
    SELECT time_bucket(INTERVAL 2 SECOND, event_time) AS slot_start, count(*) AS requests
    FROM counted_requests
    GROUP BY ALL
), excesses AS (
    SELECT slot_start,
           coalesce(requests, 0) - 5 - 2 * sum(requests) OVER () // count(*) OVER () AS excess
    FROM (
        SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 2 SECOND))
            AS slot_start
        FROM busy
    )
    LEFT JOIN busy USING (slot_start)
), backlogs AS (
    SELECT slot_start, surplus - least(min(surplus) OVER (ORDER BY slot_start), 0) AS backlog
    FROM (SELECT *, sum(excess) OVER (ORDER BY slot_start) AS surplus FROM excesses)
)
SELECT min(slot_start) AS overload_start, max(slot_start) + INTERVAL 2 SECOND AS overload_end,
       min(slot_start) FILTER (backlog > 100) + INTERVAL 2 SECOND AS alarm_at,
       max(backlog)::BIGINT AS peak_backlog
FROM (
    SELECT *, epoch(slot_start) - 2 * row_number() OVER (ORDER BY slot_start) AS run
    FROM backlogs
    WHERE backlog > 0
)
GROUP BY run
HAVING peak_backlog > 100
