-- DuckDB counts edits in bytes, so each character beyond ASCII stands in as a lower-case letter.
-- uses: clean_decisions
WITH RECURSIVE classes AS (
    SELECT case_class, count(*) AS n_decisions
    FROM clean_decisions
    WHERE case_class IS NOT NULL
    GROUP BY ALL
),
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (SELECT unnest(regexp_extract_all(case_class, '[^\x00-\x7f]')) AS letter FROM classes)
),
narrowed AS (
    SELECT case_class, translate(case_class, wide, 'abcdefghijklmnopqrstuvwxyz') AS letters
    FROM classes, alphabet
),
links AS MATERIALIZED (
    SELECT a.case_class AS member, b.case_class AS linked
    FROM narrowed a, narrowed b
    WHERE CASE WHEN abs(len(a.letters) - len(b.letters)) <= 2
        THEN levenshtein(a.letters, b.letters) <= 2 END
),
reached (case_class, member) AS (
    SELECT case_class, case_class FROM classes
    UNION
    SELECT case_class, linked FROM reached JOIN links USING (member)
)
SELECT
    c.case_class,
    c.n_decisions,
    first(member ORDER BY m.n_decisions DESC, member) AS usual_class,
    count(*) AS cluster_size
FROM classes c
JOIN reached r USING (case_class)
JOIN classes m ON m.case_class = r.member
GROUP BY c.case_class, c.n_decisions
