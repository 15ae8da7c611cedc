SELECT * FROM @departments_by_hires WHERE total_hired > 1
