SELECT file_id, folder, file_name, @target AS target
FROM folder_files
WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
