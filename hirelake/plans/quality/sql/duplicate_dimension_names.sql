WITH members AS (
    SELECT 'departments' AS table_name, id, department AS name,
           (SELECT count(*) FROM hired_employees WHERE department_id = d.id) AS hires
    FROM departments d
    UNION ALL
    SELECT 'jobs', id, job, (SELECT count(*) FROM hired_employees WHERE job_id = j.id) FROM jobs j
)
SELECT table_name, id, name, min(id) OVER alike AS first_id,
       count(*) OVER (PARTITION BY table_name, name) - 1 AS same_spelling,
       hires, CAST(sum(hires) OVER alike AS BIGINT) AS group_hires
FROM members
WHERE @folded(name) <> ''
WINDOW alike AS (PARTITION BY table_name, @folded(name))
QUALIFY count(*) OVER alike > 1
