-- uses: preserved_decisions AS decisions, numbered_copies, snapshot_versions
WITH records AS (
    SELECT
        version_no,
        decision_id,
        [coddoc, numproccnj, numantigo, classe, descrtipdoc, codorgjulg, nomeorgjulg, codmagrel,
            dthrmov, dthrpubl] AS fields
    FROM numbered_copies
    WHERE copy_no = 1
),
older AS (
    SELECT v.version_no, decision_id, fields AS was
    FROM records r JOIN snapshot_versions v ON r.version_no = v.previous_no
),
newer AS (
    SELECT version_no, decision_id, fields
    FROM records JOIN snapshot_versions USING (version_no)
    WHERE place > 1
)
SELECT
    version_no,
    decision_id,
    CASE WHEN was IS NULL THEN 'added' WHEN fields IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN array_to_string(list_filter(
        ['coddoc', 'numproccnj', 'numantigo', 'classe', 'descrtipdoc', 'codorgjulg', 'nomeorgjulg',
            'codmagrel', 'dthrmov', 'dthrpubl'],
        lambda name, i: was[i] IS DISTINCT FROM fields[i]
    ), ',') END AS changed_columns
FROM older FULL JOIN newer USING (version_no, decision_id)
WHERE was IS DISTINCT FROM fields
