-- uses: delivery_outcomes
SELECT
    source_name,
    version_no,
    'WRITE' AS operation,
    strftime(delivered_at, '%d/%m/%Y %H:%M:%S') AS committed_at,
    n_rows,
    (n_names + 3)::INTEGER AS n_columns
FROM delivery_outcomes
WHERE outcome = 'written'
