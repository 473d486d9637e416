WITH checked AS (
    SELECT event_no, unnest([
        {'rule_name': 'bad_ip', 'holds': regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
            AND list_max(try_cast(string_split(ip, '.') AS INT[])) <= 255},
        {'rule_name': 'bad_time', 'holds': event_time IS NOT NULL},
        {'rule_name': 'no_method', 'holds': method <> ''},
        {'rule_name': 'no_url', 'holds': url <> ''},
        {'rule_name': 'bad_status', 'holds': status BETWEEN 100 AND 599},
        {'rule_name': 'bad_gap', 'holds': isfinite(delta_t) AND delta_t >= 0}
    ], recursive := true)
    FROM dated_events
)
SELECT rule_name,
       count(*) FILTER (holds IS NOT TRUE) AS failed_rows,
       min(event_no) FILTER (holds IS NOT TRUE) AS first_event_no,
       count(*) AS total_rows
FROM checked
GROUP BY rule_name
