SELECT upload_id, line_no, target, name AS loaded_name,
       replace(parts.inside, '""', '"') || parts.after AS intended_name
FROM (
    SELECT *,
           regexp_extract(array_to_string(fields[2:], ','), '^"((?:[^"]|"")*)"?([^,]*)', ['inside', 'after']) AS parts
    FROM @well_formed_lines
    WHERE starts_with(name, '"')
)
