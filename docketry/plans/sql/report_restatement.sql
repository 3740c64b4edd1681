-- uses: gold_by_version
SELECT
    v.version_no,
    month,
    area,
    count(*) FILTER (g.version_no < v.version_no) AS n_before,
    count(*) FILTER (g.version_no = v.version_no) AS n_after,
    count(*) FILTER (g.version_no < v.version_no AND is_single_judge = 1) AS single_before,
    count(*) FILTER (g.version_no = v.version_no AND is_single_judge = 1) AS single_after,
    (2000 * single_before + n_before) // nullif(2 * n_before, 0) / 10 AS pct_before,
    (2000 * single_after + n_after) // nullif(2 * n_after, 0) / 10 AS pct_after
FROM snapshot_versions v
JOIN gold_by_version g ON g.version_no BETWEEN v.previous_no AND v.version_no
GROUP BY v.version_no, month, area
HAVING n_before <> n_after OR single_before <> single_after
