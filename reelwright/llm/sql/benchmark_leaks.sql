WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
following AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, next AS phrase FROM following WHERE is_item AND len(next) = least(n_words, 10)),
hits AS (
    SELECT id, item_id, unnest(range(position, position + width)) AS hit
    FROM following JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(next)
    JOIN windows ON phrase = next[:width]
    WHERE NOT is_item),
leaks AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (id) WHERE NOT is_item
