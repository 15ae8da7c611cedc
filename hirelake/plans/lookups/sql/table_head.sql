SELECT * FROM @table_scan QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY id) <= 5
