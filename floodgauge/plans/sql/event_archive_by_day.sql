SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unreadable') AS event_day,
       count(*) AS row_count, count(DISTINCT ip) AS client_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM dated_events
GROUP BY ALL
