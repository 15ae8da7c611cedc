WITH RECURSIVE batches AS MATERIALIZED (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn, CAST(sum(n) AS BIGINT) AS row_count,
           CAST(coalesce(sum(n) FILTER (b.id IS NULL), 0) AS BIGINT) AS missing_ids,
           count(b.id) FILTER (n > 1) AS repeated_ids, count(h.id) AS stored_ids,
           coalesce(list(b.id) FILTER (b.id IS NOT NULL), []) AS ids
    FROM (SELECT batch_id, id, count(*) AS n FROM hire_batches GROUP BY ALL) b
    LEFT JOIN hired_employees h ON h.id = b.id
    GROUP BY batch_id
), walk(turn, taken_ids, appended) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT b.turn, stored_ids + len(list_intersect(ids, appended)) AS taken,
           CASE WHEN missing_ids + repeated_ids + taken = 0 THEN appended || ids ELSE appended END
    FROM walk w JOIN batches b ON b.turn = w.turn + 1
)
SELECT batch_id, row_count, missing_ids, repeated_ids, taken_ids,
       CASE WHEN missing_ids + repeated_ids + taken_ids = 0 THEN 'appended' ELSE 'refused' END AS status
FROM batches JOIN walk USING (turn)
