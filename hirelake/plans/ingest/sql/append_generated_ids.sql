SELECT (SELECT coalesce(max(id), 0) FROM hired_employees) + row_number() OVER (ORDER BY upload_id, line_no) AS id,
       upload_id, line_no, name, datetime, department_id, job_id
FROM @well_formed_lines
WHERE target = 'hired_employees'
