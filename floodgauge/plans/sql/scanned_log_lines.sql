SELECT row_number() OVER (ORDER BY line_no) AS read_no, raw_line FROM access_lines
