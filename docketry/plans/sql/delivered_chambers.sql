-- The records of the latest readable crosswalk.
-- uses: crosswalk_records
SELECT *, 0 AS version_no
FROM crosswalk_records
WHERE _ingested_at = (
    SELECT strftime(max(delivered_at), '%Y-%m-%dT%H:%M:%S+00:00')
    FROM crosswalk_documents
    WHERE records IS NOT NULL
)
