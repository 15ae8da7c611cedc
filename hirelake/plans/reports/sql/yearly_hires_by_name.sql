SELECT department, job, count(*) AS hires
FROM @hire_roster
GROUP BY ALL
ORDER BY department NULLS FIRST, job NULLS FIRST
