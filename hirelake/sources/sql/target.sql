CASE WHEN file_name IN ('departments.csv', 'jobs.csv', 'hired_employees.csv') THEN file_name[:-5] END
