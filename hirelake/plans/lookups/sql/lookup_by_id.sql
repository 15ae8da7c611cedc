SELECT request_id, target, record_id, id IS NOT NULL AS found, name, datetime, department_id, job_id
FROM @single_lookups LEFT JOIN @table_scan ON table_name = target AND id = record_id
