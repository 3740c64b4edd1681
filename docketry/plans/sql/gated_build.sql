-- uses: treated_by_version, check_failures
WITH models (model, own_checks, blocking_checks) AS (
    VALUES
        ('crosswalk', range(1, 5), []),
        ('treated', [], range(1, 5)),
        ('valid', range(5, 12) || [18], range(1, 5)),
        ('quarantine', [12], range(1, 5)),
        ('gold', range(13, 18), range(1, 12) || [18])
),
model_rows AS (
    SELECT version_no, 'crosswalk' AS model FROM crosswalk_rows
    UNION ALL
    SELECT
        version_no,
        unnest(if(reject_reason IS NULL, ['treated', 'valid', 'gold'], ['treated', 'quarantine']))
    FROM treated_by_version
),
versions AS (
    SELECT version_no, list(DISTINCT check_no) AS failing
    FROM snapshot_versions LEFT JOIN check_failures USING (version_no)
    GROUP BY version_no
),
builds AS (
    SELECT
        version_no,
        model,
        list_has_any(failing, blocking_checks) AS skipped,
        array_to_string(list_sort(list_intersect(failing, own_checks)), ',') AS failed,
        (SELECT count(*) FROM model_rows r WHERE r.version_no = v.version_no AND r.model = m.model)
            AS n
    FROM versions v, models m
)
SELECT
    version_no,
    model,
    CASE WHEN skipped THEN 'skipped' WHEN failed <> '' THEN 'failed' ELSE 'ok' END AS status,
    if(skipped, NULL, n) AS n_rows,
    if(skipped, NULL, coalesce(failed, '')) AS failed_checks
FROM builds
