SELECT CASE grouping(hire_year, department_id, job_id)
            WHEN 0 THEN 'job' WHEN 1 THEN 'department' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       hire_year, department_id, job_id, count(*) AS hires,
       count(*) FILTER (hire_quarter = 1) AS q1, count(*) FILTER (hire_quarter = 2) AS q2,
       count(*) FILTER (hire_quarter = 3) AS q3, count(*) FILTER (hire_quarter = 4) AS q4
FROM @dated(hired_employees)
GROUP BY ROLLUP (hire_year, department_id, job_id)
HAVING hires > 0
