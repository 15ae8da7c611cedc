-- The largest id is carried from request to request.
WITH RECURSIVE stored AS (
    SELECT table_name AS target, id, name FROM @table_scan WHERE table_name <> 'hired_employees'
), offered AS MATERIALIZED (
    SELECT entity || 's' AS target, CASE entity WHEN 'job' THEN job_id ELSE department_id END AS id, name, request_id,
           row_number() OVER (PARTITION BY entity ORDER BY received_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM create_requests WHERE entity IN ('department', 'job'))
), walk(target, turn, id, largest) AS (
    SELECT target, 0::BIGINT, NULL::BIGINT, max(id)
    FROM (SELECT unnest(['departments', 'jobs']) AS target) LEFT JOIN stored USING (target)
    GROUP BY target
    UNION ALL
    SELECT o.target, o.turn, coalesce(o.id, largest + 1, 1), greatest(largest, coalesce(o.id, largest + 1, 1))
    FROM walk w JOIN offered o ON o.target = w.target AND o.turn = w.turn + 1
)
SELECT target, id, first(name ORDER BY turn) AS name, first(request_id ORDER BY turn) AS request_id, count(*) - 1 AS skipped
FROM (
    SELECT *, NULL::BIGINT AS request_id, 0 AS turn FROM stored
    UNION ALL
    SELECT target, walk.id, name, request_id, turn FROM walk JOIN offered USING (target, turn)
)
GROUP BY target, id
