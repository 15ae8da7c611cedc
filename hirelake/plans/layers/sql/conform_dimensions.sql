WITH stored AS (
    SELECT table_name, id, name,
           CASE WHEN @folded(name) <> '' THEN min(id) OVER (PARTITION BY table_name, @folded(name)) ELSE id END AS survivor
    FROM @table_scan
    WHERE table_name <> 'hired_employees'
), uses AS (
    SELECT table_name, coalesce(survivor, id) AS id, count(*) AS hires
    FROM (
        SELECT unnest(['departments', 'jobs']) AS table_name, unnest([coalesce(department_id, 0), coalesce(job_id, 0)]) AS id
        FROM hired_employees
    ) LEFT JOIN stored USING (table_name, id)
    GROUP BY 1, 2
), merged AS (
    SELECT table_name, survivor AS id, first(name ORDER BY stored.id) AS name,
           list(stored.id ORDER BY stored.id)[2:] AS merged_ids
    FROM stored
    GROUP BY table_name, survivor
)
SELECT table_name, id, CASE WHEN merged.merged_ids IS NULL THEN 'Unknown' ELSE name END AS name,
       merged.merged_ids IS NULL AS added, coalesce(merged.merged_ids, []) AS merged_ids, coalesce(hires, 0) AS hires
FROM merged FULL JOIN uses USING (table_name, id)
