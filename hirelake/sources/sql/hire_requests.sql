-- The complete hire requests, once each.
SELECT DISTINCT *
FROM create_requests
WHERE entity = 'hired_employee' AND employee_id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL
  AND department_id IS NOT NULL AND job_id IS NOT NULL
