WITH requests AS (SELECT DISTINCT * FROM create_requests WHERE entity = 'hired_employee')
SELECT CAST(CAST(@utc(received_at) AS DATE) - days_back AS TIMESTAMP) AS window_start, count(*) AS requests,
       count(*) FILTER (coalesce(name, '') = '') AS missing_names,
       count(*) FILTER (coalesce(datetime, '') = '') AS missing_dates,
       count(*) FILTER (datetime <> '' AND instant IS NULL) AS invalid_dates,
       count(*) FILTER (employee_id IS NULL OR department_id IS NULL OR job_id IS NULL) AS missing_keys
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM @dated(requests))
GROUP BY window_start
