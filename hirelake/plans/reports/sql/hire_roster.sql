SELECT id, name, datetime, department, job, hire_quarter FROM @named_hires WHERE hire_year = 2021
