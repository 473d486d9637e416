WITH breaches AS (
    SELECT ip, event_time FROM windowed_requests WHERE ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip, window_start ORDER BY event_time) = 51
), blocks AS (
    SELECT ip, min(event_time) AS breached_at,
           time_bucket(INTERVAL 5 SECOND, breached_at) + INTERVAL 5 SECOND AS blocked_at
    FROM breaches
    LEFT JOIN address_blocks USING (ip)
    WHERE is_trusted IS NOT TRUE
    GROUP BY ip
), judged AS (
    SELECT ip, event_time,
           EXISTS (SELECT 1 FROM attack_reports WHERE event_time BETWEEN started_at AND ended_at)
               AS is_attack
    FROM dated_events
    WHERE event_time IS NOT NULL
)
SELECT ip, breached_at, blocked_at,
       count(*) FILTER (is_attack AND event_time >= blocked_at) AS attack_stopped,
       count(*) FILTER (NOT is_attack AND event_time >= blocked_at) AS ordinary_stopped,
       count(*) FILTER (is_attack AND event_time < blocked_at) AS attack_passed,
       count(*) FILTER (NOT is_attack AND event_time < blocked_at) AS ordinary_passed,
       (SELECT count(*) FROM judged WHERE is_attack) AS attack_total,
       (SELECT count(*) FROM judged WHERE NOT is_attack) AS ordinary_total
FROM blocks
JOIN judged USING (ip)
GROUP BY ip, breached_at, blocked_at
