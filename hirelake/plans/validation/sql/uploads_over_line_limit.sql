SELECT upload_id, file_name, len(lines) AS line_count FROM @upload_files WHERE len(lines) > 1000
