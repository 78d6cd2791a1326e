-- Compares every two documents that share a shingle, which only a small corpus allows.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts)
        WHERE next_word IS NOT NULL OR n_words = 1
    )
), links AS MATERIALIZED (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON reached_id = one_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached_id) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
