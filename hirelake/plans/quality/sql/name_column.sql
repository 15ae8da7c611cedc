CASE table_name WHEN 'departments' THEN 'department' WHEN 'jobs' THEN 'job' ELSE 'name' END
