-- How many records each folder file writes, found by carrying the written keys from file to file.
-- Only keys that occur in several files are carried, as no other can stop a later one.
WITH RECURSIVE checked AS (
    SELECT file_id, folder, target, record_no, dense_rank() OVER (ORDER BY target, r.id) AS key,
           r.id IS NOT NULL AND s.id IS NULL
               AND row_number() OVER (PARTITION BY file_id, r.id ORDER BY record_no) = 1 AS sound
    FROM @folder_records r LEFT JOIN @table_scan s ON s.table_name = r.target AND s.id = r.id
), alone AS (
    SELECT file_id, coalesce(min(record_no) FILTER (NOT sound) - 1, count(*)) AS reach FROM checked GROUP BY file_id
), rivals AS MATERIALIZED (
    SELECT file_id, row_number() OVER (ORDER BY folder, target, file_id) AS turn,
           list({'key': key, 'record_no': record_no}) AS claims
    FROM (
        SELECT * FROM checked JOIN alone USING (file_id) WHERE record_no <= reach
        QUALIFY count(*) OVER (PARTITION BY key) > 1
    )
    GROUP BY file_id, folder, target
), walk(turn, file_id, stop, written) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT turn, file_id, clash, written || [c.key FOR c IN claims IF clash IS NULL OR c.record_no < clash]
    FROM (
        SELECT r.*, written, list_min([c.record_no FOR c IN claims IF list_contains(written, c.key)]) AS clash
        FROM walk w JOIN rivals r ON r.turn = w.turn + 1
    )
)
SELECT file_id, coalesce(stop - 1, reach) AS rows_written FROM alone LEFT JOIN walk USING (file_id)
