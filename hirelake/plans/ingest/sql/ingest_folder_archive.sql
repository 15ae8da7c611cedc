SELECT f.file_id, f.target,
       CASE WHEN f.target IS NULL THEN 'skipped' WHEN record_no IS NULL THEN 'loaded' ELSE 'stopped' END AS status,
       CASE WHEN NOT fits THEN 'field_count' WHEN fits AND id IS NULL THEN 'not_integer'
            WHEN fits THEN 'duplicate_id' END AS rule,
       record_no, coalesce(rows_written, 0) AS rows_written
FROM (SELECT file_id, @target AS target FROM folder_files) f
LEFT JOIN @folder_stops s ON s.file_id = f.file_id
LEFT JOIN @folder_records r ON r.file_id = f.file_id AND r.record_no = s.rows_written + 1
