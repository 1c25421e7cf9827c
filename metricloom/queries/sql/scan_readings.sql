SELECT line_id, status, * EXCLUDE (line_id, status, file_name) FROM judged_lines
