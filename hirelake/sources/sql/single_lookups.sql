SELECT *
FROM (
    SELECT request_id, received_at, unnest(['hired_employees', 'departments', 'jobs']) AS target,
           unnest([employee_id, department_id, job_id]) AS record_id
    FROM lookup_requests
)
WHERE record_id IS NOT NULL
