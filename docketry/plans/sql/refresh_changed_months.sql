-- uses: gold_by_version
WITH sides AS (
    SELECT
        g.* EXCLUDE (version_no),
        count(*) FILTER (NOT is_latest) AS in_old,
        count(*) FILTER (is_latest) AS in_new
    FROM gold_by_version g JOIN snapshot_versions USING (version_no)
    WHERE place >= (SELECT max(place) - 1 FROM snapshot_versions)
    GROUP BY ALL
)
SELECT
    month,
    CASE
        WHEN sum(in_old) = 0 THEN 'added'
        WHEN sum(in_new) = 0 THEN 'dropped'
        WHEN bool_and(in_old = in_new) THEN 'kept'
        ELSE 'rewritten'
    END AS outcome,
    sum(in_old)::BIGINT AS n_before,
    sum(in_new)::BIGINT AS n_after
FROM sides
GROUP BY month
