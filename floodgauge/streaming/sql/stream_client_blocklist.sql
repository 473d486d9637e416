SELECT ip, min(window_start) AS first_breach, max(window_start) AS last_breach,
       count(*) AS breach_windows, max(sent) AS peak_count
FROM (SELECT ip, window_start, count(*) AS sent FROM windowed_messages GROUP BY ALL)
LEFT JOIN address_blocks USING (ip)
WHERE sent > 50 AND ip IS NOT NULL AND is_trusted IS NOT TRUE
GROUP BY ip
