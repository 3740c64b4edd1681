SELECT asked_version, version_no, s.* EXCLUDE (version_no)
FROM (VALUES (0), (9)) AS requests (asked_version)
JOIN decision_snapshots s ON version_no <= asked_version
QUALIFY version_no = max(version_no) OVER (PARTITION BY asked_version)
