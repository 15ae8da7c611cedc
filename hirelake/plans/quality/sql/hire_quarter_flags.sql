SELECT id, hire_year, if(hire_quarter = 1, 1, 0) AS q1, if(hire_quarter = 2, 1, 0) AS q2,
       if(hire_quarter = 3, 1, 0) AS q3, if(hire_quarter = 4, 1, 0) AS q4
FROM @dated(hired_employees)
