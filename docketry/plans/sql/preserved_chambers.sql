-- The crosswalk rows that apply to each decisions version.
-- uses: snapshot_versions
SELECT c.* EXCLUDE (version_no), v.version_no
FROM snapshot_versions v
JOIN chamber_snapshots c ON c.version_no = v.chamber_version
