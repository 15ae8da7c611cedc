SELECT l.request_id, l.employee_id,
       CASE WHEN h.id IS NOT NULL THEN 'stored'
            WHEN c.received_at <= l.received_at THEN 'created'
            WHEN c.received_at > l.received_at THEN 'too_early'
            ELSE 'unknown' END AS status,
       CASE WHEN c.received_at <= l.received_at THEN c.name ELSE h.name END AS name,
       @utc(c.received_at) AS created_at
FROM lookup_requests l
LEFT JOIN hired_employees h ON h.id = l.employee_id
LEFT JOIN @first_hire_requests c ON c.employee_id = l.employee_id
WHERE l.employee_id IS NOT NULL
