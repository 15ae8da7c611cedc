SELECT id, coalesce(nullif(name, ''), 'Unknown') AS name, coalesce(nullif(datetime, ''), '2020-12-31') AS datetime,
       coalesce(department_id, 0) AS department_id, coalesce(job_id, 0) AS job_id
FROM hired_employees
