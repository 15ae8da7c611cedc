-- The first uploaded line of each department and job id that is not stored.
SELECT target, l.id, l.name, upload_id
FROM @well_formed_lines l ANTI JOIN @table_scan s ON s.table_name = l.target AND s.id = l.id
WHERE target <> 'hired_employees'
QUALIFY row_number() OVER (PARTITION BY target, l.id ORDER BY upload_id, line_no) = 1
