-- uses: resolve_bodies, clean_crosswalk
WITH votes AS (
    SELECT
        lookup_key, regexp_extract(body_original, '\(ANTIGA (\d{1,9})ª', 1) AS vote, count(*) AS n
    FROM resolve_bodies
    WHERE lookup_key IS NOT NULL AND vote <> ''
    GROUP BY ALL
),
winners AS (
    SELECT
        lookup_key AS chamber,
        first(number ORDER BY n DESC, number) AS derived_number,
        max(n)::BIGINT AS n_votes,
        (sum(n) - max(n))::BIGINT AS n_other_votes
    FROM (SELECT lookup_key, vote::INTEGER AS number, sum(n) AS n FROM votes GROUP BY ALL)
    GROUP BY lookup_key
)
SELECT
    *,
    CASE
        WHEN listed_number IS NULL THEN 'unlisted'
        WHEN listed_number = derived_number THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM winners
LEFT JOIN (SELECT chamber, min(legacy_number) AS listed_number FROM clean_crosswalk GROUP BY ALL)
    USING (chamber)
