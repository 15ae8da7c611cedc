WITH names AS (
    SELECT target, id, name FROM @new_dimension_rows
    UNION ALL SELECT table_name, id, name FROM @table_scan
), silver AS (
    SELECT coalesce(nullif(datetime, ''), '2020-12-31') AS datetime,
           coalesce(department_id, 0) AS department_id, coalesce(job_id, 0) AS job_id
    FROM (SELECT * FROM hired_employees UNION ALL BY NAME SELECT * FROM @append_generated_ids)
), counted AS (
    SELECT d.id AS department_id, d.name AS department, j.id AS job_id, j.name AS job, hire_quarter
    FROM @dated(silver) h
    LEFT JOIN names d ON d.target = 'departments' AND d.id = h.department_id
    LEFT JOIN names j ON j.target = 'jobs' AND j.id = h.job_id
    WHERE hire_year = 2021
)
SELECT 'by_quarter' AS report, NULL::BIGINT AS department_id, department, job,
       count(*) FILTER (hire_quarter = 1) AS q1, count(*) FILTER (hire_quarter = 2) AS q2,
       count(*) FILTER (hire_quarter = 3) AS q3, count(*) FILTER (hire_quarter = 4) AS q4, count(*) AS total_hired
FROM counted
WHERE job_id IS NOT NULL
GROUP BY department, job
UNION ALL
SELECT 'above_mean', department_id, department, NULL, NULL, NULL, NULL, NULL, count(*)
FROM counted
WHERE department_id IS NOT NULL
GROUP BY department_id, department
QUALIFY count(*) > avg(count(*)) OVER ()
