-- The earliest complete request for each hire id that is not stored.
SELECT *
FROM @hire_requests
WHERE employee_id NOT IN (SELECT id FROM hired_employees)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY received_at, request_id) = 1
