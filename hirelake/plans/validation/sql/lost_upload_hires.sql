WITH arrived AS (
    SELECT name, datetime, department_id, job_id FROM hired_employees
    UNION ALL
    SELECT name, datetime, department_id, job_id FROM @well_formed_lines WHERE target = 'hired_employees'
)
SELECT upload_id, line_no, name, datetime, department_id, job_id
FROM @upload_lines ANTI JOIN arrived USING (name, datetime, department_id, job_id)
WHERE target = 'hired_employees' AND keys_ok AND (line_no > 1 OR id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY name, datetime, department_id, job_id ORDER BY upload_id, line_no) = 1
