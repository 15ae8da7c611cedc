SELECT *, avg(total_hired) OVER () AS mean_hired, total_hired > mean_hired AS above_mean,
       rank() OVER (ORDER BY total_hired DESC) AS hiring_rank
FROM (
    SELECT id, d.department, coalesce(total_hired, 0) AS total_hired
    FROM departments d LEFT JOIN @departments_by_hires USING (id)
)
