-- uses: gold_by_version
SELECT
    version_no,
    chamber_version,
    area,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single,
    (2000 * n_single + n_decisions) // (2 * n_decisions) / 10 AS pct_single
FROM gold_by_version
JOIN snapshot_versions USING (version_no)
GROUP BY version_no, chamber_version, area
