-- One row per failure of each check in each version.
-- uses: treated_copies
WITH valid AS (SELECT * FROM treated_copies WHERE copy_no = 1 AND reject_reason IS NULL)
SELECT version_no, 1 AS check_no FROM crosswalk_rows WHERE chamber IS NULL
UNION ALL
SELECT version_no, 2 FROM crosswalk_rows GROUP BY version_no, chamber HAVING count(chamber) > 1
UNION ALL
SELECT version_no, 3 FROM crosswalk_rows WHERE area NOT IN ('PUBLICO', 'PRIVADO')
GROUP BY version_no, area
UNION ALL
SELECT version_no, 4 FROM crosswalk_rows
GROUP BY version_no, legacy_number HAVING count(legacy_number) > 1
UNION ALL
SELECT version_no, unnest([5, 13]) FROM valid WHERE decision_id IS NULL
UNION ALL
SELECT version_no, unnest([6, 14]) FROM valid
GROUP BY version_no, decision_id HAVING count(decision_id) > 1
UNION ALL
SELECT version_no, unnest([7, 16]) FROM valid WHERE decision_date IS NULL
UNION ALL
SELECT version_no, 8 FROM valid WHERE decision_type NOT IN ('ACORDAO', 'MONOCRATICA')
GROUP BY version_no, decision_type
UNION ALL
SELECT version_no, 9 FROM valid WHERE area NOT IN ('PUBLICO', 'PRIVADO', 'CRIMINAL', 'OUTROS')
GROUP BY version_no, area
UNION ALL
SELECT version_no, 10 FROM valid
WHERE class_group NOT IN (
    'APELACAO', 'AGRAVO DE INSTRUMENTO', 'OUTROS AGRAVOS', 'REMESSA NECESSARIA', 'OUTRAS CLASSES'
)
GROUP BY version_no, class_group
UNION ALL
SELECT version_no, 11
FROM valid v ANTI JOIN crosswalk_rows c ON c.version_no = v.version_no AND c.chamber = v.body
WHERE contains(body, 'CAMARA DE DIREITO')
UNION ALL
SELECT version_no, 15 FROM valid WHERE area IS NULL
UNION ALL
SELECT version_no, 17 FROM valid WHERE is_single_judge NOT IN (0, 1)
GROUP BY version_no, is_single_judge
UNION ALL
SELECT version_no, 18 FROM valid WHERE ends_with(body, 'CAMARA CIVEL') GROUP BY version_no, body
