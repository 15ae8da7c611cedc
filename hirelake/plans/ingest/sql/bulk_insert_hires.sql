WITH counted AS (
    SELECT batch_id, row_no, id, count(*) FILTER (id IS NULL) OVER (ORDER BY batch_id, row_no) AS generated,
           coalesce((SELECT max(id) FROM hired_employees), first_value(id) OVER (ORDER BY batch_id, row_no), 0) AS start
    FROM hire_batches
), assigned AS (
    SELECT batch_id, row_no, id IS NULL AS is_generated,
           CAST(coalesce(id, generated + greatest(start, max(id::HUGEINT - generated) OVER (ORDER BY batch_id, row_no)))
                AS BIGINT) AS id
    FROM counted
)
SELECT batch_id, row_no, id,
       CASE WHEN is_generated THEN 'generated'
            WHEN id IN (SELECT id FROM hired_employees)
              OR row_number() OVER (PARTITION BY id ORDER BY batch_id, row_no) > 1 THEN 'skipped'
            ELSE 'inserted' END AS outcome
FROM assigned
