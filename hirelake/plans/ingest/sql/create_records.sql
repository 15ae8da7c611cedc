WITH requests AS (
    SELECT DISTINCT request_id, received_at, entity,
           CASE entity WHEN 'hired_employee' THEN employee_id WHEN 'department' THEN department_id
                       WHEN 'job' THEN job_id END AS record_id,
           record_id IS NOT NULL AND name IS NOT NULL
               AND (entity <> 'hired_employee'
                    OR (datetime IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL)) AS complete
    FROM create_requests
)
SELECT request_id, entity, record_id,
       CASE WHEN entity NOT IN ('hired_employee', 'department', 'job') THEN 'unknown_entity'
            WHEN NOT complete THEN 'missing_value'
            WHEN s.id IS NOT NULL
              OR row_number() OVER (PARTITION BY entity, record_id, complete ORDER BY received_at, request_id) > 1
                THEN 'duplicate_id'
            ELSE 'created' END AS status
FROM requests LEFT JOIN @table_scan s ON s.table_name = entity || 's' AND s.id = record_id
