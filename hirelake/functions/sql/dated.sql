-- The rows of a relation with the UTC instant and year and the written quarter of their datetime.
SELECT * EXCLUDE (day_text, clock, seconds, fraction, zone),
       CAST(year(instant) AS INTEGER) AS hire_year,
       CAST(quarter(TRY_CAST(day_text AS DATE)) AS INTEGER) AS hire_quarter
FROM (
    SELECT *,
           TRY_CAST(day_text || ' ' || coalesce(nullif(clock, ''), '00:00') || ':' || lpad(seconds, 2, '0')
                    || '.' || rpad(fraction, 6, '0') AS TIMESTAMP)
           - to_minutes(coalesce(TRY_CAST(zone[1:3] AS INTEGER) * 60 + TRY_CAST(zone[1] || zone[5:6] AS INTEGER), 0))
               AS instant
    FROM (
        SELECT *, unnest(regexp_extract(
            CASE WHEN datetime >= '0001' THEN datetime ELSE '' END,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                || '(?:Z|([+-](?:0\d|1[0-4]):[0-5]\d))?)?\z',
            ['day_text', 'clock', 'seconds', 'fraction', 'zone']))
        FROM $1
    )
)
