WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda at_letter:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * at_letter + 1, 5))::INT]), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM digested
