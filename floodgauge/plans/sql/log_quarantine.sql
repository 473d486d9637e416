SELECT line_no, log_file, raw_line,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN NOT well_shaped THEN 'bad_shape'
            ELSE 'bad_time' END AS reason
FROM inspected_lines
WHERE event_time IS NULL
