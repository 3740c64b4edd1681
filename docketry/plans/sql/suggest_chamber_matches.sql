-- DuckDB counts edits in bytes, so each character beyond ASCII stands in as a lower-case letter.
-- uses: resolve_bodies, clean_crosswalk
WITH unmatched AS (
    SELECT coalesce(lookup_key, body_original) AS unmatched_name, count(*) AS n_decisions
    FROM resolve_bodies
    WHERE (unmapped OR lookup_key IS NULL) AND NOT from_legacy_name AND unmatched_name <> ''
    GROUP BY ALL
),
known AS (SELECT DISTINCT unnest([chamber, legacy_name]) AS name FROM clean_crosswalk),
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (
        SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter
        FROM (SELECT name FROM known UNION SELECT unmatched_name FROM unmatched)
    )
),
nearest AS (
    SELECT
        unmatched_name,
        name,
        levenshtein(
            translate(unmatched_name, wide, 'abcdefghijklmnopqrstuvwxyz'),
            translate(name, wide, 'abcdefghijklmnopqrstuvwxyz')
        ) AS edits
    FROM unmatched, known, alphabet
    WHERE name <> '' AND edits <= 3
    QUALIFY edits = min(edits) OVER (PARTITION BY unmatched_name)
)
SELECT
    unmatched_name,
    n_decisions,
    min(name) AS suggestion,
    min(edits)::INTEGER AS distance,
    count(name)::INTEGER AS n_tied
FROM unmatched LEFT JOIN nearest USING (unmatched_name)
GROUP BY ALL
