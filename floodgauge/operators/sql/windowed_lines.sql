-- Each valid line, once for each of its five windows.
SELECT *, time_bucket(INTERVAL 2 SECOND, event_time) - to_seconds(back) AS window_start
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM inspected_lines WHERE event_time IS NOT NULL)
