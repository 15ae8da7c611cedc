WITH hires AS @dated(hired_employees)
SELECT column_name, orphan_id, count(*) AS hires, count(*) FILTER (hire_year = 2021) AS hires_2021
FROM (
    SELECT 'department_id' AS column_name, department_id AS orphan_id, hire_year
    FROM hires ANTI JOIN departments d ON d.id = department_id
    UNION ALL
    SELECT 'job_id', job_id, hire_year FROM hires ANTI JOIN jobs j ON j.id = job_id
)
WHERE orphan_id IS NOT NULL
GROUP BY ALL
