SELECT department, job, CAST(hire_quarter AS VARCHAR) AS q, count(*) AS employees FROM @hire_roster GROUP BY ALL
