WITH lines AS @upload_lines
SELECT upload_id, 0::BIGINT AS line_no, 0 AS field_no,
       CASE WHEN len(lines) = 0 THEN 'empty_file' ELSE 'line_limit' END AS rule, CAST(len(lines) AS VARCHAR) AS detail
FROM @upload_files
WHERE len(lines) NOT BETWEEN 1 AND 1000
UNION ALL
SELECT upload_id, line_no, 1, 'header', fields[1] FROM lines WHERE line_no = 1 AND id IS NULL
UNION ALL
SELECT upload_id, line_no, 0, 'field_count', CAST(len(fields) AS VARCHAR) FROM lines WHERE len(fields) < width
UNION ALL
SELECT upload_id, line_no, field_no, 'not_integer', fields[field_no]
FROM (SELECT *, unnest(CASE WHEN target = 'hired_employees' THEN [4, 5] ELSE [1] END) AS field_no FROM lines)
WHERE len(fields) >= width AND @integer(fields[field_no]) IS NULL
