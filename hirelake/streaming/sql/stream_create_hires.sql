SELECT employee_id AS id, name, datetime, department_id, job_id, request_id FROM @first_hire_requests
