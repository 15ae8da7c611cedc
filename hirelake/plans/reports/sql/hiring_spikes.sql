WITH daily AS (
    SELECT department_id, CAST(instant AS DATE) AS hire_date, count(*) AS hires
    FROM @dated(hired_employees)
    WHERE instant IS NOT NULL AND department_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.department_id, d.hire_date, d.hires, CAST(coalesce(sum(p.hires), 0) AS BIGINT) AS prior_hires
FROM daily d LEFT JOIN daily p ON p.department_id = d.department_id AND d.hire_date - p.hire_date BETWEEN 1 AND 28
WHERE d.hires >= 5
GROUP BY ALL
HAVING d.hires * 28 > 5 * prior_hires
