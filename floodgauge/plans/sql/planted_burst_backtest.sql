WITH trials AS (
    SELECT hour_start, unnest([500, 295, 1000]) AS burst_size, unnest([0, 0, 34000]) AS step_us
    FROM (SELECT DISTINCT date_trunc('hour', event_time) AS hour_start FROM counted_requests)
), planted_events AS (
    SELECT *, hour_start + INTERVAL 3410 SECOND
        + to_microseconds(unnest(range(burst_size)) * step_us) AS event_time
    FROM trials
), planted AS (
    SELECT hour_start, burst_size, step_us,
           time_bucket(INTERVAL 2 SECOND, event_time) - to_seconds(back) AS window_start,
           count(*) AS added
    FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM planted_events)
    GROUP BY ALL
)
SELECT hour_start, burst_size, step_us,
       max(added + coalesce(request_count, 0)) AS peak_count,
       count(*) FILTER (added + coalesce(request_count, 0) > 300) AS anomalous_windows,
       anomalous_windows > 0 AS detected,
       coalesce(max(request_count), 0) AS background_peak
FROM planted
LEFT JOIN window_counts USING (window_start)
GROUP BY hour_start, burst_size, step_us
