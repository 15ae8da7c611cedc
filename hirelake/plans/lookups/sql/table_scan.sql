SELECT 'hired_employees' AS table_name, id, name, datetime, department_id, job_id FROM hired_employees
UNION ALL SELECT 'departments', id, department, NULL, NULL, NULL FROM departments
UNION ALL SELECT 'jobs', id, job, NULL, NULL, NULL FROM jobs
