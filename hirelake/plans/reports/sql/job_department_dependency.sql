SELECT job_id, CAST(sum(n) AS BIGINT) AS hires, count(*) AS department_count,
       first(department_id ORDER BY n DESC, department_id) AS main_department_id, max(p) AS main_share,
       sum(p * log2(1 / p)) AS entropy
FROM (
    SELECT job_id, department_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY job_id) AS p
    FROM hired_employees
    WHERE job_id IS NOT NULL AND department_id IS NOT NULL
    GROUP BY job_id, department_id
)
GROUP BY job_id
