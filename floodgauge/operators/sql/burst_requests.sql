-- The counted requests made during an episode.
SELECT r.*, episode_start, episode_end
FROM counted_requests r
JOIN episodes ON event_time >= episode_start AND event_time < episode_end
