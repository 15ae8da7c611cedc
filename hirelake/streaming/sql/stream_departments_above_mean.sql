SELECT id, department, total_hired, mean_hired FROM @margins_above_mean
