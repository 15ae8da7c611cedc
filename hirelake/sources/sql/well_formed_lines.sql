-- The lines of the uploads that have a target and break no rule.
SELECT *
FROM @upload_lines
WHERE target IS NOT NULL
QUALIFY bool_and(len(fields) >= width AND keys_ok AND line_no <= 1000 AND (line_no > 1 OR id IS NOT NULL))
            OVER (PARTITION BY upload_id)
