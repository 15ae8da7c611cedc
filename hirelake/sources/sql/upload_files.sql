-- Every upload with its target and the list of its lines.
SELECT upload_id, file_name, @target AS target,
       CASE WHEN text = '' THEN [] ELSE string_split(regexp_replace(text, '\n\z', ''), chr(10)) END AS lines
FROM (SELECT *, @plain_text AS text FROM uploads)
