SELECT department_id, job_id, hire_quarter, count(*) AS hires
FROM @dated(hired_employees)
WHERE hire_year = 2021
GROUP BY ALL
