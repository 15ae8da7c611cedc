SELECT upload_id, count(*) AS line_count, count(*) FILTER (first_sent < upload_id) AS repeated_lines,
       min(first_sent) AS first_upload_id
FROM (
    SELECT upload_id,
           CASE WHEN name <> '' AND datetime <> ''
                THEN min(upload_id) OVER (PARTITION BY name, datetime, department_id, job_id) END AS first_sent
    FROM @well_formed_lines
    WHERE target = 'hired_employees'
)
GROUP BY upload_id
HAVING repeated_lines > 0
