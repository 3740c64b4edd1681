-- uses: treated_by_version
WITH held AS (
    SELECT
        decision_id,
        min(version_no) AS first_version,
        arg_min(reject_reason, version_no) AS first_reason,
        count(*)::INTEGER AS n_versions_held
    FROM treated_by_version
    WHERE reject_reason IS NOT NULL
    GROUP BY decision_id
),
latest AS (
    SELECT * FROM treated_by_version JOIN snapshot_versions USING (version_no) WHERE is_latest
)
SELECT
    held.*,
    (
        SELECT min(t.version_no)
        FROM treated_by_version t
        WHERE t.decision_id = held.decision_id
            AND t.version_no > first_version
            AND t.reject_reason IS NULL
    ) AS released_version,
    CASE
        WHEN is_latest IS NULL THEN 'withdrawn'
        WHEN reject_reason IS NULL THEN 'valid'
        ELSE 'quarantined'
    END AS outcome,
    reject_reason AS last_reason
FROM held LEFT JOIN latest USING (decision_id)
