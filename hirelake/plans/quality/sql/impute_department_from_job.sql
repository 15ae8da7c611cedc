SELECT h.id, h.job_id, count(p.department_id) AS candidates,
       CASE WHEN candidates = 1 THEN min(p.department_id) ELSE 0 END AS department_id
FROM hired_employees h LEFT JOIN @job_department_pairs p ON p.job_id = h.job_id
WHERE h.department_id IS NULL
GROUP BY h.id, h.job_id
