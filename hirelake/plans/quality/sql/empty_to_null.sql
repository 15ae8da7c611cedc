SELECT * REPLACE (nullif(name, '') AS name, nullif(datetime, '') AS datetime) FROM @table_scan
