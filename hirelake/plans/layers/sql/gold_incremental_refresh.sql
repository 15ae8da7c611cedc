WITH hires AS (
    SELECT datetime, department_id, job_id, false AS is_new FROM hired_employees
    UNION ALL
    SELECT datetime, department_id, job_id, true
    FROM hire_batches ANTI JOIN hired_employees USING (id)
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY batch_id, row_no) = 1
)
SELECT department, job,
       count(*) FILTER (hire_quarter = 1) AS q1, count(*) FILTER (hire_quarter = 2) AS q2,
       count(*) FILTER (hire_quarter = 3) AS q3, count(*) FILTER (hire_quarter = 4) AS q4,
       count(*) FILTER (is_new) AS added
FROM @dated(hires) LEFT JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
WHERE hire_year = 2021
GROUP BY ALL
HAVING added > 0
