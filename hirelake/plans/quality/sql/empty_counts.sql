SELECT table_name, column_name, empty_count FROM @profile_missing_values
