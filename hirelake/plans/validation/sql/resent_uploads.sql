SELECT upload_id, min(upload_id) OVER copies AS first_upload_id, row_number() OVER copies AS copy_no,
       coalesce(n, 0) AS doubled_hires
FROM uploads
LEFT JOIN (SELECT upload_id, count(*) AS n FROM @well_formed_lines WHERE target = 'hired_employees' GROUP BY upload_id)
    USING (upload_id)
WINDOW copies AS (PARTITION BY file_name, content ORDER BY upload_id)
QUALIFY copy_no > 1
