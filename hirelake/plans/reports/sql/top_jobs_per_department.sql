SELECT department_id, department,
       CAST(row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, job_id) AS INTEGER) AS job_rank,
       job_id, job, count(*) AS hires, count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share
FROM @hires_of_year JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
GROUP BY department_id, department, job_id, job
QUALIFY job_rank <= 3
