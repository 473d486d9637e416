SELECT line_no, ip, original_time, method, url, status, size_text
FROM inspected_lines
WHERE well_shaped
