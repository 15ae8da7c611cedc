WITH monthly AS (
    SELECT department_id, month(instant) AS x, count(*) AS n
    FROM @dated(hired_employees)
    WHERE hire_year = 2021 AND department_id IN (SELECT id FROM departments)
    GROUP BY ALL
), sums AS (
    -- Months without hires add nothing to these sums. The squared deviations of 1 to 12 add up to 143.
    SELECT department_id, CAST(sum(n) AS BIGINT) AS hires, sum((2 * x - 13) * n) / 2 AS sxy,
           (12 * sum(n * n) - sum(n) * sum(n)) / 12 AS syy
    FROM monthly
    GROUP BY department_id
)
SELECT department_id, hires, sxy / 143 AS slope, (11 * hires - 6 * sxy) / 132 AS intercept,
       sxy * sxy / (143 * nullif(syy, 0)) AS r_squared
FROM sums
