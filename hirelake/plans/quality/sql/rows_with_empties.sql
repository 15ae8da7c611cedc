SELECT *,
       CASE WHEN name = '' THEN [@name_column] ELSE [] END
       || CASE WHEN datetime = '' THEN ['datetime'] ELSE [] END AS empty_columns
FROM @table_scan
WHERE name = '' OR datetime = ''
