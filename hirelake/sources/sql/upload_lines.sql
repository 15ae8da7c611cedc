-- Every line of every upload, raw and typed.
SELECT *,
       CASE WHEN target = 'hired_employees' THEN 5 WHEN target IS NOT NULL THEN 2 END AS width,
       @integer(fields[1]) AS id,
       fields[2] AS name,
       CASE WHEN target = 'hired_employees' THEN fields[3] END AS datetime,
       CASE WHEN target = 'hired_employees' THEN @integer(fields[4]) END AS department_id,
       CASE WHEN target = 'hired_employees' THEN @integer(fields[5]) END AS job_id,
       CASE WHEN target = 'hired_employees' THEN department_id IS NOT NULL AND job_id IS NOT NULL
            WHEN target IS NOT NULL THEN id IS NOT NULL END AS keys_ok
FROM (
    SELECT upload_id, file_name, target, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM @upload_files
)
