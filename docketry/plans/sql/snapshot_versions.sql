-- Each decisions version with its place, its predecessor and the crosswalk version it uses.
SELECT
    version_no,
    row_number() OVER (ORDER BY version_no) AS place,
    lag(version_no) OVER (ORDER BY version_no) AS previous_no,
    version_no = max(version_no) OVER () AS is_latest,
    (SELECT max(c.version_no) FROM chamber_snapshots c WHERE c.version_no <= v.version_no)
        AS chamber_version
FROM (SELECT DISTINCT version_no FROM decision_snapshots) v
