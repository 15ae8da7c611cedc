SELECT id, name, datetime, department_id, job_id, file_id, record_no
FROM @folder_records JOIN @folder_stops USING (file_id)
WHERE target = 'hired_employees' AND record_no <= rows_written
