SELECT *, avg(total_hired) OVER () AS mean_hired, total_hired - mean_hired AS margin
FROM @departments_by_hires
QUALIFY total_hired > mean_hired
