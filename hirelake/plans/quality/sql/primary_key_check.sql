SELECT table_name, CAST(coalesce(sum(uses), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(uses) FILTER (id IS NULL), 0) AS BIGINT) AS missing_ids,
       count(id) FILTER (uses > 1) AS repeated_ids
FROM (SELECT unnest(['departments', 'jobs', 'hired_employees']) AS table_name)
LEFT JOIN (SELECT table_name, id, count(*) AS uses FROM @table_scan GROUP BY ALL) USING (table_name)
GROUP BY table_name
