-- What a reader finds after each attempt: the version before, and then the version itself.
-- uses: gold_by_version
SELECT
    attempts.version_no,
    attempt_no,
    month,
    area,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single
FROM (
    SELECT version_no, 1 AS attempt_no, previous_no AS published FROM snapshot_versions
    UNION ALL
    SELECT version_no, 2, version_no FROM snapshot_versions
) attempts
JOIN gold_by_version gold ON gold.version_no = published
GROUP BY ALL
