SELECT table_name, count(id) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (SELECT unnest(['departments', 'jobs', 'hired_employees']) AS table_name) LEFT JOIN @table_scan USING (table_name)
GROUP BY table_name
