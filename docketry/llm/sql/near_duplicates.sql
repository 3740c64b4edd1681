-- The exact similarity of every two documents that share a shingle, and the closure of the links.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT
        doc_id,
        list_distinct(
            [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
        ) AS shingles
    FROM worded
    WHERE len(words) > 0
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a
    JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    coalesce(len(shingles), 0) AS n_shingles,
    component_id,
    doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sets USING (doc_id)
