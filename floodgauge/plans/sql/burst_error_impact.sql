WITH phases AS (
    SELECT episode_start, 'before' AS phase,
           episode_start - INTERVAL 60 SECOND AS begins, episode_start AS ends
    FROM episodes
    UNION ALL SELECT episode_start, 'during', episode_start, episode_end FROM episodes
    UNION ALL SELECT episode_start, 'after', episode_end, episode_end + INTERVAL 60 SECOND
    FROM episodes
)
SELECT episode_start, phase, count(event_no) AS event_count,
       count(*) FILTER (status BETWEEN 500 AND 599) AS error_count,
       error_count / nullif(event_count, 0) AS error_share
FROM phases
LEFT JOIN dated_events ON event_time >= begins AND event_time < ends
GROUP BY episode_start, phase
