SELECT b.id, b.name, b.datetime, b.department_id, b.job_id, batch_id,
       CASE WHEN h.id IS NULL THEN 'inserted'
            WHEN (b.name, b.datetime, b.department_id, b.job_id)
                 IS NOT DISTINCT FROM (h.name, h.datetime, h.department_id, h.job_id) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM hire_batches b LEFT JOIN hired_employees h ON h.id = b.id
WHERE b.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY batch_id DESC, row_no DESC) = 1
