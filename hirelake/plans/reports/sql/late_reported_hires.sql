WITH created AS @first_hire_requests
SELECT hire_year, CAST(quarter(instant) AS INTEGER) AS hire_quarter, count(*) AS hires,
       count(*) FILTER (late <= 0) AS on_time, count(*) FILTER (late BETWEEN 1 AND 30) AS late_30,
       count(*) FILTER (late > 30) AS late_more, CAST(greatest(max(late), 0) AS INTEGER) AS max_days_late
FROM (
    SELECT hire_year, instant,
           CAST(@utc(received_at) AS DATE) - last_day(date_trunc('quarter', instant) + INTERVAL 2 MONTH) AS late
    FROM @dated(created)
    WHERE instant IS NOT NULL
)
GROUP BY ALL
