WITH columns(table_name, column_name, place, data_type) AS (
    VALUES ('departments', 'id', 1, 'bigint'), ('departments', 'department', 2, 'string'),
           ('jobs', 'id', 1, 'bigint'), ('jobs', 'job', 2, 'string'),
           ('hired_employees', 'id', 1, 'bigint'), ('hired_employees', 'name', 2, 'string'),
           ('hired_employees', 'datetime', 3, 'string'), ('hired_employees', 'department_id', 4, 'bigint'),
           ('hired_employees', 'job_id', 5, 'bigint')
), cells AS (
    SELECT table_name, column_name, data_type, id, [id, name, datetime, department_id, job_id][place] AS cell
    FROM columns LEFT JOIN @tables_as_text USING (table_name)
)
SELECT table_name, column_name, data_type, count(id) AS row_count, count(id) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count
FROM cells
GROUP BY ALL
