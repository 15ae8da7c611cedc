SELECT job_id, count(department_id) AS department_count FROM @job_department_pairs GROUP BY job_id
