WITH names AS (
    SELECT target, id, arg_max(name, line_no) AS name, upload_id FROM @well_formed_lines GROUP BY target, id, upload_id
    UNION ALL SELECT table_name, id, name, NULL FROM @table_scan
), changes AS (
    SELECT *
    FROM names
    WHERE target <> 'hired_employees'
    WINDOW w AS (PARTITION BY target, id ORDER BY upload_id NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
)
SELECT target, id, row_number() OVER v AS version_no, name,
       upload_id AS from_upload_id, lead(upload_id) OVER v AS to_upload_id
FROM changes
WINDOW v AS (PARTITION BY target, id ORDER BY upload_id NULLS FIRST)
