SELECT target, l.id, l.name, l.datetime, l.department_id, l.job_id, upload_id, line_no
FROM (SELECT * FROM @well_formed_lines QUALIFY bool_and(id IS NOT NULL) OVER (PARTITION BY upload_id)) l
ANTI JOIN @table_scan s ON s.table_name = l.target AND s.id = l.id
QUALIFY row_number() OVER (PARTITION BY target, l.id ORDER BY upload_id, line_no) = 1
