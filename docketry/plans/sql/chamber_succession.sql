-- uses: loaded_copies, clean_crosswalk
WITH RECURSIVE steps AS (
    SELECT legacy_name AS name, min(chamber) AS successor
    FROM clean_crosswalk
    WHERE legacy_name <> '' AND chamber <> '' AND legacy_name <> chamber
    GROUP BY ALL
),
bodies AS (
    SELECT
        body_original,
        coalesce(lookup_key, body_original) AS start,
        count(*) AS n_decisions,
        sum(is_single_judge)::BIGINT AS n_single
    FROM loaded_copies
    WHERE copy_no = 1 AND reject_reason IS NULL AND body_original <> ''
    GROUP BY ALL
),
walks (start, name, n_steps) AS (
    SELECT DISTINCT start, start, 0 FROM bodies
    UNION ALL
    SELECT start, successor, n_steps + 1
    FROM walks JOIN steps USING (name)
    WHERE n_steps < (SELECT count(*) FROM steps)
)
SELECT body_original, name AS final_body, n_steps, n_decisions, n_single
FROM bodies
LEFT JOIN (SELECT * FROM walks ANTI JOIN steps USING (name)) USING (start)
