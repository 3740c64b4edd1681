-- The oldest preserved crosswalk as version 0 and the newest as version 1.
SELECT * REPLACE (0 AS version_no) FROM chamber_snapshots c
WHERE c.version_no = (SELECT min(version_no) FROM chamber_snapshots)
UNION ALL
SELECT * REPLACE (1 AS version_no) FROM chamber_snapshots c
WHERE c.version_no = (SELECT max(version_no) FROM chamber_snapshots)
