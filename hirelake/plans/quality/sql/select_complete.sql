SELECT id, datetime, department_id, job_id
FROM hired_employees
WHERE datetime <> '' AND department_id IS NOT NULL AND job_id IS NOT NULL
