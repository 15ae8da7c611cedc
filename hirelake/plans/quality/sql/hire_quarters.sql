SELECT id, datetime, hire_quarter FROM @dated(hired_employees)
