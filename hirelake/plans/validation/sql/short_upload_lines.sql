SELECT upload_id, line_no, target, width AS expected, CAST(len(fields) AS INTEGER) AS actual
FROM @upload_lines
WHERE len(fields) < width
