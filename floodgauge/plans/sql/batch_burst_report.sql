WITH planted AS (
    SELECT TIMESTAMP '2019-01-22 03:56:50' - to_seconds(unnest([0, 2, 4, 6, 8])) AS window_start,
           500 AS request_count
), counts AS (
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
           sum(request_count)::BIGINT AS request_count,
           (SELECT count(*) FROM request_events) AS input_records
    FROM (SELECT * FROM window_counts UNION ALL BY NAME SELECT * FROM planted)
    GROUP BY window_start
)
SELECT 'anomaly' AS section, * FROM counts WHERE request_count > 300
UNION ALL
(SELECT 'traffic', * FROM counts ORDER BY window_start LIMIT 20)
