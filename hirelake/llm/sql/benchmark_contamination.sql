WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
places AS (SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM places
),
item_windows AS (SELECT id AS item_id, ahead AS phrase FROM onward WHERE is_item AND len(ahead) = least(n_words, 13)),
document_windows AS (
    SELECT id, place, width, ahead[1:width] AS phrase
    FROM onward JOIN (SELECT DISTINCT len(phrase) AS width FROM item_windows) ON width <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word_no FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
