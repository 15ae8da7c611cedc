SELECT job_id, department_id FROM hired_employees GROUP BY ALL
