-- Each archived crosswalk file with its records, or null for a file that cannot be read.
SELECT
    * EXCLUDE (records),
    CASE
        WHEN json_type(records) = 'ARRAY'
            AND [r FOR r IN records::JSON[] IF json_type(r) IS DISTINCT FROM 'OBJECT'] = []
        THEN records::JSON[]
    END AS records
FROM (
    SELECT
        *,
        left(sha256(file_text), 16) AS fingerprint,
        if(json_valid(file_text), file_text, NULL) -> 'camaras' AS records
    FROM crosswalk_files
)
