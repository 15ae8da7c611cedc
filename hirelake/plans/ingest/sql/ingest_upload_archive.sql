WITH faults AS (
    SELECT upload_id, rule, nullif(line_no, 0) AS line_no
    FROM @upload_violations
    QUALIFY row_number() OVER (
        PARTITION BY upload_id
        ORDER BY list_position(['empty_file', 'line_limit', 'header', 'field_count', 'not_integer'], rule), line_no) = 1
), written AS (
    SELECT upload_id FROM @well_formed_lines WHERE target = 'hired_employees'
    UNION ALL SELECT upload_id FROM @new_dimension_rows
)
SELECT upload_id, target,
       CASE WHEN rule IS NOT NULL THEN 'rejected' WHEN target IS NULL THEN 'skipped' ELSE 'loaded' END AS status,
       rule, line_no, coalesce(n, 0) AS rows_written
FROM @upload_files
LEFT JOIN faults USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) AS n FROM written GROUP BY upload_id) USING (upload_id)
