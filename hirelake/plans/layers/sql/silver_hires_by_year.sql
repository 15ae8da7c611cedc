WITH filled AS @impute_defaults
SELECT f.id, f.name, instant AS hired_at, hire_year, hire_quarter, f.department_id, department, f.job_id, job,
       (f.name, f.datetime, f.department_id, f.job_id)
           IS DISTINCT FROM (h.name, h.datetime, h.department_id, h.job_id) AS imputed
FROM @dated(filled) f
JOIN hired_employees h ON h.id = f.id
LEFT JOIN departments d ON d.id = f.department_id
LEFT JOIN jobs j ON j.id = f.job_id
