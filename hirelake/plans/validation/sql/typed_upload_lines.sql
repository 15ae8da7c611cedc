SELECT upload_id, line_no, target, id, name, datetime, department_id, job_id, keys_ok
FROM @upload_lines
WHERE len(fields) >= width
