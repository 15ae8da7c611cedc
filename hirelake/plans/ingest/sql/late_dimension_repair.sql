WITH extended AS (
    SELECT target, id, name, true AS is_new FROM @new_dimension_rows
    UNION ALL SELECT table_name, id, name, false FROM @table_scan
)
SELECT h.id, d.name AS department, j.name AS job,
       coalesce(d.is_new, false) AS department_repaired, coalesce(j.is_new, false) AS job_repaired
FROM hired_employees h
LEFT JOIN extended d ON d.target = 'departments' AND d.id = h.department_id
LEFT JOIN extended j ON j.target = 'jobs' AND j.id = h.job_id
WHERE d.is_new OR j.is_new
