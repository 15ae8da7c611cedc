SELECT table_name, CAST(id AS VARCHAR) AS id, name, datetime,
       CAST(department_id AS VARCHAR) AS department_id, CAST(job_id AS VARCHAR) AS job_id
FROM @table_scan
