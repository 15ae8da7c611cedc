SELECT table_name, id, found IS NOT NULL AS found, name, datetime, department_id, job_id
FROM (
    SELECT table_name, unnest([1, 7, 98, 700, 3000, 0, -1]::BIGINT[]) AS id
    FROM (SELECT unnest(['departments', 'jobs', 'hired_employees']) AS table_name)
) LEFT JOIN (SELECT *, true AS found FROM @table_scan) USING (table_name, id)
