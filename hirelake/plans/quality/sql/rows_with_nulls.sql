SELECT *,
       CASE WHEN name IS NULL THEN [@name_column] ELSE [] END
       || CASE WHEN table_name = 'hired_employees' AND datetime IS NULL THEN ['datetime'] ELSE [] END
       || CASE WHEN table_name = 'hired_employees' AND department_id IS NULL THEN ['department_id'] ELSE [] END
       || CASE WHEN table_name = 'hired_employees' AND job_id IS NULL THEN ['job_id'] ELSE [] END AS null_columns
FROM @table_scan
WHERE len(null_columns) > 0
