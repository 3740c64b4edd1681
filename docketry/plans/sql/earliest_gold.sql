-- uses: gold_by_version
SELECT * EXCLUDE (version_no)
FROM gold_by_version
WHERE version_no = (SELECT min(version_no) FROM decision_snapshots)
