SELECT id, name, datetime, department_id, job_id, file_id, record_no
FROM @folder_records
WHERE target = 'hired_employees' AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM hired_employees UNION ALL SELECT id FROM @keep_until_first_error)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY folder, file_id, record_no) = 1
