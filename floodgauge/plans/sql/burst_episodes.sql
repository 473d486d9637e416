SELECT episodes.*, request_count
FROM episodes
JOIN (SELECT episode_start, count(*) AS request_count FROM burst_requests GROUP BY ALL)
    USING (episode_start)
