SELECT regexp_replace(datetime, '[0-9]', '9', 'g') AS shape, count(*) AS hires, count(instant) AS valid_hires,
       arg_min(datetime, id) AS example
FROM @dated(hired_employees)
GROUP BY shape
