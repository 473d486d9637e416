SELECT time_bucket(INTERVAL 2 SECOND, event_time) - to_seconds(back) AS window_start,
       count(*) FILTER (abs(ahead_us) <= 30000000) AS request_count,
       count(*) FILTER (ahead_us > 30000000) AS ahead_count,
       count(*) FILTER (ahead_us < -30000000) AS late_count,
       request_count > 300 AS is_anomaly
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM counted_drifting_messages)
GROUP BY window_start
