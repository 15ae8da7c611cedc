-- Every record of the folder files that have a target, raw and typed. Fields are cut first, then grouped.
WITH tokens AS (
    SELECT file_id, folder, target, generate_subscripts(found, 1) AS token_no, unnest(found) AS token
    FROM (
        SELECT file_id, folder, @target AS target,
               regexp_extract_all(chr(10) || @plain_text, '[,\n](?:"(?:[^"]|"")*"?)?[^,\n]*') AS found
        FROM folder_files
    )
    WHERE target IS NOT NULL
), placed AS (
    SELECT *, count(*) FILTER (token[1] = chr(10)) OVER (PARTITION BY file_id ORDER BY token_no) AS row_no,
           regexp_extract(token, '(?s)^.(?:"((?:[^"]|"")*)"?)?(.*)', ['inside', 'after']) AS parts
    FROM tokens
), records AS (
    SELECT file_id, folder, target, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS record_no,
           list(replace(parts.inside, '""', '"') || parts.after ORDER BY token_no) AS fields
    FROM placed
    GROUP BY file_id, folder, target, row_no
    HAVING sum(length(token)) > 1
)
SELECT *,
       CASE WHEN target = 'hired_employees' THEN len(fields) = 5 ELSE len(fields) >= 2 END AS fits,
       CASE WHEN NOT fits THEN NULL
            WHEN target = 'hired_employees' THEN @loose_integer(fields[1])
            ELSE @integer(fields[1]) END AS id,
       fields[2] AS name, fields[3] AS datetime,
       @loose_integer(fields[4]) AS department_id, @loose_integer(fields[5]) AS job_id
FROM records
