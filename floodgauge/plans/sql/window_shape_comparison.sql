WITH shaped AS (
    SELECT event_no, floor(epoch(event_time))::BIGINT AS at_s,
           unnest([2, 10, 10, 30, 60]) AS size_s, unnest([2, 2, 10, 5, 10]) AS slide_s
    FROM counted_requests
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY size_s, slide_s, window_no) AS in_window
    FROM (
        SELECT *, floor(at_s / slide_s) - unnest(range(size_s // slide_s)) AS window_no FROM shaped
    )
)
SELECT size_s, slide_s,
       count(DISTINCT window_no) AS window_count,
       count(DISTINCT window_no) FILTER (in_window > 30 * size_s) AS anomalous_windows,
       coalesce(max(in_window), 0) AS peak_count,
       count(DISTINCT event_no) FILTER (in_window > 30 * size_s) AS flagged_events
FROM (VALUES (2, 2), (10, 2), (10, 10), (30, 5), (60, 10)) shapes (size_s, slide_s)
LEFT JOIN placed USING (size_s, slide_s)
GROUP BY size_s, slide_s
