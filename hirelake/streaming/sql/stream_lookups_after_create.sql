SELECT c.request_id AS create_request_id, l.request_id AS lookup_request_id, c.employee_id,
       @utc(c.received_at) AS created_at, @utc(l.received_at) AS looked_up_at
FROM @hire_requests c
LEFT JOIN lookup_requests l
    ON l.employee_id = c.employee_id
    AND epoch_us(l.received_at) - epoch_us(c.received_at) BETWEEN 0 AND 168 * 3600000000
