SELECT id, name, datetime, department_id, job_id FROM @dated(hired_employees) WHERE hire_year = 2021
