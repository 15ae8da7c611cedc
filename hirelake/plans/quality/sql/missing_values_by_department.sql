SELECT department_id, count(*) AS hires,
       count(*) FILTER (coalesce(name, '') = '') AS missing_names,
       count(*) FILTER (coalesce(datetime, '') = '') AS missing_dates,
       count(*) FILTER (datetime <> '' AND instant IS NULL) AS invalid_dates,
       count(*) - count(job_id) AS missing_jobs,
       count(job_id) - count(j.id) AS unknown_jobs,
       count(*) FILTER (name <> '' AND instant IS NOT NULL AND j.id IS NOT NULL) AS clean_hires
FROM @dated(hired_employees) LEFT JOIN jobs j ON j.id = job_id
GROUP BY department_id
