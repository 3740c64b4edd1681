-- One row per archived CSV file and lower-case header name.
-- uses: csv_lines
SELECT DISTINCT file_id, delivered_at, lower(unnest(fields)) AS column_name
FROM csv_lines
WHERE line_no = 1
