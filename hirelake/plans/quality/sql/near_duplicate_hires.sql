-- DuckDB's edit distance counts bytes, so every place of the longer name is tried by code point instead.
WITH hires AS (
    SELECT id, name, department_id, job_id, CAST(instant AS DATE) AS day, @folded(name) AS text
    FROM @dated(hired_employees)
    WHERE text <> ''
), pairs AS (
    SELECT a.id AS first_id, b.id AS second_id, a.name AS first_name, b.name AS second_name,
           if(length(a.text) >= length(b.text), a.text, b.text) AS longer,
           if(length(a.text) >= length(b.text), b.text, a.text) AS shorter
    FROM hires a JOIN hires b USING (department_id, job_id, day)
    WHERE a.id < b.id AND a.text <> b.text AND abs(length(a.text) - length(b.text)) <= 1
)
SELECT DISTINCT first_id, second_id, first_name, second_name
FROM (SELECT *, unnest(generate_series(1, length(longer))) AS place FROM pairs)
WHERE left(longer, place - 1) = left(shorter, place - 1)
  AND right(longer, length(longer) - place) = right(shorter, length(longer) - place)
