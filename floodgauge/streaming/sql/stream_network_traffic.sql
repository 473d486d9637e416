SELECT date_trunc('minute', event_time) AS minute_start,
       coalesce(owner_name, '(unknown)') AS owner_name, count(*) AS request_count
FROM counted_messages
LEFT JOIN address_blocks USING (ip)
GROUP BY ALL
