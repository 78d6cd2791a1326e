WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), words AS (
    SELECT doc_id, item_id, number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts
), passages AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT item_id, len(ahead) AS width, ahead AS passage
    FROM passages WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 10)
), tried AS (
    SELECT doc_id, start, ahead[:width] AS passage
    FROM passages, (SELECT DISTINCT width FROM windows) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM tried JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
