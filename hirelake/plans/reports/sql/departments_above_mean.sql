SELECT id, department, total_hired FROM @margins_above_mean ORDER BY total_hired DESC, id
