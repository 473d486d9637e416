SELECT count(*) AS lines_read, count(event_time) AS lines_valid FROM inspected_lines
