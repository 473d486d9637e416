WITH marked AS (
    SELECT time_bucket(INTERVAL 2 SECOND, event_time) AS slot_start,
           max(event_time) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark,
           unnest([0, 5, 30, 60, 300, 3600]) AS delay_s
    FROM counted_messages
), losses AS (
    SELECT delay_s, len(list_filter(
        [2, 4, 6, 8, 10], lambda ahead: slot_start + to_seconds(ahead + delay_s) <= mark
    )) AS lost
    FROM marked
)
SELECT delay_s, count(lost) AS counted_messages,
       count(*) FILTER (lost BETWEEN 1 AND 4) AS partly_lost,
       count(*) FILTER (lost = 5) AS wholly_lost,
       coalesce(sum(lost), 0)::BIGINT AS lost_contributions
FROM (SELECT unnest([0, 5, 30, 60, 300, 3600]) AS delay_s)
LEFT JOIN losses USING (delay_s)
GROUP BY delay_s
