SELECT d.id, department, count(*) AS total_hired
FROM @hires_of_year JOIN departments d ON d.id = department_id
GROUP BY ALL
ORDER BY total_hired DESC, d.id
