SELECT min(id) AS id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees
WHERE name <> '' AND datetime <> ''
GROUP BY ALL
UNION ALL
SELECT *, 1 FROM hired_employees WHERE coalesce(name, '') = '' OR coalesce(datetime, '') = ''
