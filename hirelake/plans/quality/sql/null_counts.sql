SELECT table_name, column_name, data_type, null_count FROM @profile_missing_values
