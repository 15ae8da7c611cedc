SELECT CAST(date_trunc('month', @utc(received_at)) AS DATE) AS received_month, target, count(*) AS uploads,
       count(*) FILTER (rule = 'empty_file') AS empty_file, count(*) FILTER (rule = 'line_limit') AS line_limit,
       count(*) FILTER (rule = 'header') AS header, count(*) FILTER (rule = 'field_count') AS field_count,
       count(*) FILTER (rule = 'not_integer') AS not_integer,
       count(rule) / count(*) AS rejected_share,
       CAST(coalesce(sum(line_count) FILTER (rule IS NOT NULL), 0) AS BIGINT) AS rejected_lines
FROM @ingest_upload_archive
JOIN uploads USING (upload_id)
JOIN (SELECT upload_id, len(lines) AS line_count FROM @upload_files) USING (upload_id)
GROUP BY ALL
