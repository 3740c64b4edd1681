SELECT 'descrtipdoc' AS column_name, descrtipdoc AS bad_value, count(*) AS n_rows
FROM raw_decisions
WHERE descrtipdoc NOT IN ('Acórdão', 'Decisão monocrática')
GROUP BY ALL
UNION ALL
SELECT 'area', area, count(*)
FROM raw_chambers
WHERE area NOT IN ('PUBLICO', 'PRIVADO')
GROUP BY ALL
