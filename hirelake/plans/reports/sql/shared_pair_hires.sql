SELECT job_id, department_id, count(*) AS hires, department_count
FROM hired_employees JOIN @jobs_in_many_departments USING (job_id)
WHERE department_id IS NOT NULL
GROUP BY ALL
