SELECT * FROM @departments_per_job WHERE department_count > 1
