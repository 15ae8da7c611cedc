SELECT id, count(*) AS claims, count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
       list_sort(list(DISTINCT source)) AS sources
FROM (
    SELECT 'hired_employees' AS source, id, name, datetime, department_id, job_id FROM hired_employees
    UNION ALL SELECT 'hire_batches', id, name, datetime, department_id, job_id FROM hire_batches WHERE id IS NOT NULL
    UNION ALL SELECT 'create_requests', employee_id, name, datetime, department_id, job_id FROM @hire_requests
    UNION ALL SELECT 'folder_files', id, name, datetime, department_id, job_id FROM @typed_folder_hires
)
GROUP BY id
HAVING versions > 1
