-- The dated hires that the quarterly reports count, with both names.
SELECT h.*, d.department, j.job
FROM @dated(hired_employees) h
LEFT JOIN departments d ON d.id = h.department_id
JOIN jobs j ON j.id = h.job_id
WHERE hire_year IS NOT NULL
