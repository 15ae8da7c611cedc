SELECT table_name, id, new_name AS name, new_datetime AS datetime, department_id, job_id,
       new_name IS DISTINCT FROM name OR new_datetime IS DISTINCT FROM datetime AS changed
FROM (
    SELECT *, regexp_replace(coalesce(name, ''), '\r\n?', chr(10), 'g') AS new_name,
           CASE WHEN table_name = 'hired_employees' THEN regexp_replace(coalesce(datetime, ''), '\r\n?', chr(10), 'g') END
               AS new_datetime
    FROM @table_scan
)
