SELECT hire_year, department, job,
       count(*) FILTER (hire_quarter = 1) AS q1, count(*) FILTER (hire_quarter = 2) AS q2,
       count(*) FILTER (hire_quarter = 3) AS q3, count(*) FILTER (hire_quarter = 4) AS q4
FROM @named_hires
GROUP BY ALL
