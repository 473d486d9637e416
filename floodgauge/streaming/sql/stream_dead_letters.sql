SELECT partition_no, offset_no,
       CASE WHEN malformed THEN 'malformed'
            WHEN url IS NULL THEN 'no_url'
            WHEN NOT counted THEN 'image'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN arrived_at > event_time + INTERVAL 30 SECOND THEN 'late'
            ELSE 'accepted' END AS route,
       event_time
FROM decoded_messages
