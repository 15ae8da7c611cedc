SELECT avg(total_hired) AS mean_hired FROM @departments_by_hires
