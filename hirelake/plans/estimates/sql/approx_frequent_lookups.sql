SELECT target, record_id, count(*) AS lookups_estimate
FROM @single_lookups
GROUP BY target, record_id
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
