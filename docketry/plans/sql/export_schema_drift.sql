-- uses: csv_headers
WITH deliveries AS (
    SELECT delivered_at, count(*) AS n, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous
    FROM export_files
    GROUP BY delivered_at
),
required AS (
    SELECT unnest([
        '_id', 'coddoc', 'numproccnj', 'numantigo', 'classe', 'descrtipdoc', 'codorgjulg',
        'nomeorgjulg', 'codmagrel', 'dthrmov', 'dthrpubl'
    ]) AS name
),
counted AS (
    SELECT
        d.*,
        name,
        name IN (SELECT name FROM required) AS is_required,
        (SELECT count(*) FROM csv_headers h
            WHERE h.delivered_at = d.delivered_at AND column_name = name) AS n_now,
        (SELECT count(*) FROM csv_headers h
            WHERE h.delivered_at = d.previous AND column_name = name) AS n_before
    FROM deliveries d, (SELECT name FROM required UNION SELECT column_name FROM csv_headers)
)
SELECT
    delivered_at,
    name AS column_name,
    is_required,
    n_now AS n_files_with,
    n - n_now AS n_files_without,
    CASE
        WHEN previous IS NOT NULL AND n_now > 0 AND n_before = 0 THEN 'added'
        WHEN n_now = 0 AND n_before > 0 THEN 'dropped'
        ELSE 'same'
    END AS drift
FROM counted
WHERE is_required OR n_now + n_before > 0
