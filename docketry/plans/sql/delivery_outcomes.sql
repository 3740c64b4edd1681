-- Each delivery with its own size, and what it does to its source's versions.
-- uses: csv_lines, csv_headers, crosswalk_documents
WITH deliveries AS (
    SELECT
        'decisions' AS source_name,
        delivered_at,
        if(len(hashes) = 1, hashes[1], left(sha256(array_to_string(hashes, '')), 16))
            AS fingerprint,
        n_records,
        (SELECT count(DISTINCT column_name) FROM csv_headers h
            WHERE h.delivered_at = d.delivered_at) AS n_names
    FROM (
        SELECT
            delivered_at,
            list(fingerprint ORDER BY fingerprint) FILTER (line_no = 1) AS hashes,
            count(*) FILTER (line_no > 1) AS n_records
        FROM csv_lines
        GROUP BY delivered_at
    ) d
    UNION ALL
    SELECT
        'chambers',
        delivered_at,
        fingerprint,
        len(records),
        list_unique([lower(k) FOR k IN flatten([json_keys(r) FOR r IN records])])
    FROM crosswalk_documents
),
judged AS (
    SELECT
        *,
        CASE
            WHEN n_records IS NULL THEN 'rejected'
            WHEN fingerprint = lag(fingerprint) OVER (
                PARTITION BY source_name, n_records IS NULL ORDER BY delivered_at
            ) THEN 'unchanged'
            ELSE 'written'
        END AS outcome
    FROM deliveries
)
SELECT
    *,
    nullif(count(*) FILTER (outcome = 'written') OVER so_far, 0)::INTEGER - 1 AS version_no,
    last_value(n_records IGNORE NULLS) OVER so_far AS n_rows
FROM judged
WINDOW so_far AS (PARTITION BY source_name ORDER BY delivered_at)
