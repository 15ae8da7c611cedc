WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT * FROM @job_department_pairs
    WHERE department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs)
), links AS MATERIALIZED (
    SELECT DISTINCT x.department_id AS a, y.department_id AS b FROM pairs x JOIN pairs y USING (job_id)
), reach(department_id, reached) AS (
    SELECT id, id FROM departments
    UNION
    SELECT department_id, b FROM reach JOIN links ON a = reached
), members AS (
    SELECT department_id, min(reached) AS component_id, count(*) AS department_count FROM reach GROUP BY department_id
)
SELECT department_id, component_id, department_count, job_count
FROM members
JOIN (
    SELECT component_id, count(DISTINCT job_id) AS job_count
    FROM members LEFT JOIN pairs USING (department_id)
    GROUP BY component_id
) USING (component_id)
