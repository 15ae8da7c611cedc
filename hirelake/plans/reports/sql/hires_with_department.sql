SELECT h.*, department FROM hired_employees h LEFT JOIN departments d ON d.id = department_id
