SELECT id, datetime, datetime[1:4] || '-Q' || hire_quarter AS written_period,
       printf('%04d-Q%d', hire_year, quarter(instant)) AS utc_period,
       printf('%04d-Q%d', hire_year, hire_quarter) AS report_period
FROM @dated(hired_employees)
WHERE written_period <> utc_period
