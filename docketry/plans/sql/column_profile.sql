-- uses: raw_cells
SELECT
    column_name,
    sum(n_rows - n)::BIGINT AS n_null,
    sum(if(value = '', n, 0))::BIGINT AS n_empty,
    count(value) AS n_distinct,
    min(value) AS min_value,
    max(value) AS max_value,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM (
    SELECT column_name, value, count(*) AS n_rows, count(value) AS n FROM raw_cells GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0, 0
    FROM (DESCRIBE SELECT * EXCLUDE (_source_file, _file_hash, _ingested_at) FROM raw_decisions)
)
GROUP BY column_name
