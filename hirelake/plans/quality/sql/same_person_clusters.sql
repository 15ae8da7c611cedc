WITH RECURSIVE hires AS (
    SELECT id, @folded(name) AS person, instant, department_id, job_id
    FROM @dated(hired_employees)
    WHERE person NOT IN ('', 'unknown')
), links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM hires x JOIN hires y USING (person)
    WHERE x.id <> y.id AND abs(epoch_us(x.instant) - epoch_us(y.instant)) <= 168 * 3600000000
      AND (x.department_id = y.department_id OR x.job_id = y.job_id)
), reach(id, reached) AS (
    SELECT a, b FROM links
    UNION
    SELECT id, b FROM reach JOIN links ON a = reached
)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
