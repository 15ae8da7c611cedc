SELECT id, datetime, hire_year FROM @dated(hired_employees)
