WITH RECURSIVE above AS MATERIALIZED (
    SELECT hire_year, d.id, department, count(*) AS total_hired,
           avg(count(*)) OVER (PARTITION BY hire_year) AS mean_hired
    FROM @dated(hired_employees) JOIN departments d ON d.id = department_id
    WHERE hire_year IS NOT NULL
    GROUP BY hire_year, d.id, department
    QUALIFY total_hired > mean_hired
), runs AS (
    SELECT hire_year, id, 1 AS streak FROM above
    UNION ALL
    SELECT a.hire_year, a.id, streak + 1 FROM runs r JOIN above a ON a.id = r.id AND a.hire_year = r.hire_year + 1
)
SELECT hire_year, id, department, total_hired, mean_hired, max(streak) AS streak
FROM above JOIN runs USING (hire_year, id)
GROUP BY ALL
