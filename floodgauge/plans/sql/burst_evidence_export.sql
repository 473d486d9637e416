SELECT event_no, episode_start, event_time, ip, method, url, status, counted
FROM dated_events
JOIN episodes ON event_time >= episode_start AND event_time < episode_end
