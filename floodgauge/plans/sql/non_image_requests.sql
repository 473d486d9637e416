SELECT * FROM request_events WHERE url NOT LIKE '%.png' AND url NOT LIKE '%.jpg'
