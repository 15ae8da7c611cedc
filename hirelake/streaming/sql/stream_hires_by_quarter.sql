WITH hires AS (SELECT * FROM hired_employees UNION ALL BY NAME SELECT * FROM @append_generated_ids)
SELECT department, job,
       count(*) FILTER (hire_quarter = 1) AS q1, count(*) FILTER (hire_quarter = 2) AS q2,
       count(*) FILTER (hire_quarter = 3) AS q3, count(*) FILTER (hire_quarter = 4) AS q4
FROM @dated(hires) LEFT JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
WHERE hire_year = 2021
GROUP BY ALL
