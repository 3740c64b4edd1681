SELECT 'decisions' AS source_name, version_no, count(*) AS n_rows, 14 AS n_columns
FROM decision_snapshots
GROUP BY version_no
UNION ALL
SELECT 'chambers', version_no, count(*), 4 FROM chamber_snapshots GROUP BY version_no
