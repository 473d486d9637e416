WITH ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY event_time DESC, delivery_no, partition_no, offset_no)
               AS place
    FROM counted_drifting_messages
), marks AS (
    SELECT delivery_no,
           min(min(place)) OVER before_previous AS leader_place,
           max(max(event_time) FILTER (ahead_us <= 30000000)) OVER before_previous AS plausible
    FROM (SELECT DISTINCT delivery_no FROM drifting_messages)
    LEFT JOIN ranked USING (delivery_no)
    GROUP BY delivery_no
    WINDOW before_previous
        AS (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
), closings AS (
    SELECT delivery_no, place,
           time_bucket(INTERVAL 2 SECOND, event_time) + to_seconds(to_end + 30) AS closes_at
    FROM (SELECT *, unnest([2, 4, 6, 8, 10]) AS to_end FROM ranked)
), losses AS (
    SELECT leader.partition_no, leader.offset_no, leader.event_time, leader.ahead_us,
           closings.place,
           count(*) FILTER (closes_at <= leader.event_time AND (closes_at <= plausible) IS NOT TRUE)
               AS lost
    FROM marks
    JOIN ranked leader ON leader.place = leader_place AND leader.ahead_us > 30000000
    LEFT JOIN closings ON closings.delivery_no = marks.delivery_no
    GROUP BY ALL
)
SELECT partition_no, offset_no, event_time, ahead_us,
       count(*) FILTER (lost > 0) AS late_messages,
       count(*) FILTER (lost = 5) AS wholly_lost,
       sum(lost)::BIGINT AS lost_contributions
FROM losses
GROUP BY ALL
