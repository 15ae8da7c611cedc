SELECT id,
       CASE WHEN coalesce(datetime, '') = '' THEN 'missing' WHEN instant IS NULL THEN 'invalid' ELSE 'valid' END
           AS date_status,
       instant AS hired_at, hire_year,
       CASE WHEN instant IS NOT NULL THEN TRY_CAST(datetime[6:7] AS INTEGER) END AS hire_month, hire_quarter
FROM @dated(hired_employees)
