WITH history AS (
    SELECT * FROM replayed_events WHERE round_no = 0
), requests AS (
    SELECT event_time FROM history WHERE url NOT LIKE '%.png' AND url NOT LIKE '%.jpg'
    UNION ALL
    SELECT unnest(repeat([coalesce(max(event_time), TIMESTAMP '2030-01-01')], 500)) FROM history
), counts AS (
    SELECT time_bucket(INTERVAL 2 SECOND, event_time) + to_seconds(ahead) AS window_end,
           count(*) AS request_count
    FROM (SELECT *, unnest([2, 4, 6, 8, 10]) AS ahead FROM requests)
    GROUP BY ALL
)
SELECT *, max(request_count) OVER (ORDER BY window_end ROWS 2 PRECEDING) AS recent_peak,
       CASE WHEN recent_peak > 300 THEN 'alert' ELSE 'ok' END AS state,
       row_number() OVER (ORDER BY window_end DESC) <= 40 AS served
FROM counts
QUALIFY served OR state = 'alert'
