WITH RECURSIVE counts AS (
    SELECT department_id, job_id, count(*) AS n FROM @hires_of_year GROUP BY ALL
), steps AS (
    SELECT 0 AS step, p.department_id, p.job_id, p.n AS observed,
           coalesce(d.n, 0) AS without_job, coalesce(j.n, 0) AS without_department, CAST(p.n AS DOUBLE) AS estimated
    FROM counts p
    LEFT JOIN counts d ON d.department_id = p.department_id AND d.job_id IS NULL
    LEFT JOIN counts j ON j.job_id = p.job_id AND j.department_id IS NULL
    WHERE p.department_id IS NOT NULL AND p.job_id IS NOT NULL
    UNION ALL
    SELECT step + 1, department_id, job_id, observed, without_job, without_department,
           observed + without_job * estimated / sum(estimated) OVER (PARTITION BY department_id)
                    + without_department * estimated / sum(estimated) OVER (PARTITION BY job_id)
    FROM steps
    WHERE step < 10
)
SELECT department_id, job_id, observed, estimated FROM steps WHERE step = 10
