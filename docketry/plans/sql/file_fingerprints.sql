SELECT
    source_name,
    file_id,
    strlen(file_text) AS n_bytes,
    left(sha256(file_text), 16) AS fingerprint,
    first(file_id) OVER (PARTITION BY source_name, file_text ORDER BY delivered_at, file_id)
        AS first_file_id
FROM (
    SELECT 'decisions' AS source_name, * FROM export_files
    UNION ALL
    SELECT 'chambers', * FROM crosswalk_files
)
