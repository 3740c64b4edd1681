-- uses: raw_cells
SELECT column_name, value AS repeated_value, count(*) AS n_rows
FROM raw_cells
WHERE column_name IN ('_id', 'coddoc')
GROUP BY ALL
HAVING count(value) > 1
