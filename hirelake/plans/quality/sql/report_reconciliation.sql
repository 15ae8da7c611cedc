SELECT hire_year, count(*) AS hires,
       count(*) FILTER (d.id IS NOT NULL AND j.id IS NOT NULL) AS both_known,
       count(*) FILTER (d.id IS NULL AND j.id IS NOT NULL) AS job_only,
       count(*) FILTER (d.id IS NOT NULL AND j.id IS NULL) AS department_only,
       count(*) FILTER (d.id IS NULL AND j.id IS NULL) AS neither_known
FROM @dated(hired_employees) LEFT JOIN departments d ON d.id = department_id LEFT JOIN jobs j ON j.id = job_id
GROUP BY hire_year
