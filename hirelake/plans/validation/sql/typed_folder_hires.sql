SELECT file_id, record_no, id, name, datetime, department_id, job_id
FROM @folder_records
WHERE target = 'hired_employees' AND id IS NOT NULL
