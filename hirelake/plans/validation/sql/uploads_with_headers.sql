SELECT upload_id, file_name, fields[1] AS first_field FROM @upload_lines WHERE line_no = 1 AND id IS NULL
