WITH latest AS (
    SELECT target, id, name, upload_id
    FROM @well_formed_lines
    WHERE target <> 'hired_employees'
    QUALIFY row_number() OVER (PARTITION BY target, id ORDER BY upload_id DESC, line_no DESC) = 1
)
SELECT coalesce(target, table_name) AS target, coalesce(l.id, s.id) AS id, coalesce(l.name, s.name) AS name, upload_id,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN l.id IS NOT NULL AND l.name IS DISTINCT FROM s.name THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest l
FULL JOIN (SELECT * FROM @table_scan WHERE table_name <> 'hired_employees') s ON table_name = target AND s.id = l.id
