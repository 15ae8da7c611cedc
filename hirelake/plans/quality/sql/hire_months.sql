SELECT id, datetime, CAST(@integer(datetime[6:7]) AS INTEGER) AS hire_month FROM hired_employees
