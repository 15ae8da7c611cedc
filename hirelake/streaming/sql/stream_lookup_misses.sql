SELECT CAST(@utc(received_at) AS DATE) AS lookup_date, target, count(*) AS lookups, count(*) - count(id) AS misses
FROM @single_lookups LEFT JOIN @table_scan ON table_name = target AND id = record_id
GROUP BY ALL
