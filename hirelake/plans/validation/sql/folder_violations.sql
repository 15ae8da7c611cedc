WITH records AS @folder_records
SELECT file_id, record_no, 'field_count' AS rule, CAST(len(fields) AS VARCHAR) AS detail FROM records WHERE NOT fits
UNION ALL
SELECT file_id, record_no, 'not_integer', fields[1] FROM records WHERE fits AND id IS NULL
UNION ALL
SELECT file_id, record_no, 'stored_id', fields[1]
FROM records r SEMI JOIN @table_scan s ON s.table_name = r.target AND s.id = r.id
UNION ALL
SELECT file_id, record_no, 'repeated_id', fields[1]
FROM records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY record_no) > 1
UNION ALL
SELECT file_id, record_no, 'bad_department_id', fields[4]
FROM records
WHERE fits AND target = 'hired_employees' AND fields[4] <> '' AND department_id IS NULL
UNION ALL
SELECT file_id, record_no, 'bad_job_id', fields[5]
FROM records
WHERE fits AND target = 'hired_employees' AND fields[5] <> '' AND job_id IS NULL
