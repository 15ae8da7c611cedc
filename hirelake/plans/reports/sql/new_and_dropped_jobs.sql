SELECT department_id, job_id, CASE WHEN min(hire_year) = 2021 THEN 'new' ELSE 'dropped' END AS status, count(*) AS hires
FROM @dated(hired_employees)
WHERE hire_year IN (2020, 2021) AND department_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY department_id, job_id
HAVING count(DISTINCT hire_year) = 1
