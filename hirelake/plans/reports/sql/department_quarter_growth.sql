WITH counts AS (
    SELECT department_id, hire_year, hire_year * 4 + hire_quarter AS serial, count(*) AS n
    FROM @dated(hired_employees)
    WHERE hire_year IS NOT NULL AND department_id IN (SELECT id FROM departments)
    GROUP BY ALL
), quarters AS (
    SELECT *, unnest([1, 2, 3, 4]) AS hire_quarter FROM (SELECT DISTINCT department_id, hire_year FROM counts)
)
SELECT q.department_id, q.hire_year, hire_quarter, coalesce(own.n, 0) AS hires,
       coalesce(back_1.n, 0) AS previous_quarter, coalesce(back_4.n, 0) AS previous_year,
       CAST(sum(coalesce(own.n, 0)) OVER (PARTITION BY q.department_id, q.hire_year ORDER BY hire_quarter) AS BIGINT)
           AS year_to_date,
       (coalesce(own.n, 0) - back_4.n) / back_4.n AS growth
FROM quarters q
LEFT JOIN counts own ON own.department_id = q.department_id AND own.serial = q.hire_year * 4 + hire_quarter
LEFT JOIN counts back_1 ON back_1.department_id = q.department_id AND back_1.serial = q.hire_year * 4 + hire_quarter - 1
LEFT JOIN counts back_4 ON back_4.department_id = q.department_id AND back_4.serial = q.hire_year * 4 + hire_quarter - 4
