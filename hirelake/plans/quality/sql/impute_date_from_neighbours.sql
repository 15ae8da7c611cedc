WITH hires AS (SELECT id, CAST(instant AS DATE) AS day FROM @dated(hired_employees)),
donors AS (SELECT * FROM hires WHERE day IS NOT NULL),
chosen AS (
    SELECT h.id,
           CASE WHEN below.id IS NULL OR above.id::HUGEINT - h.id < h.id::HUGEINT - below.id THEN above.id
                ELSE below.id END AS donor_id
    FROM (SELECT id FROM hires WHERE day IS NULL) h
    ASOF LEFT JOIN donors below ON h.id > below.id
    ASOF LEFT JOIN donors above ON h.id < above.id
)
SELECT c.id, donor_id, coalesce(day, DATE '2020-12-31') AS hire_date FROM chosen c LEFT JOIN donors d ON d.id = donor_id
