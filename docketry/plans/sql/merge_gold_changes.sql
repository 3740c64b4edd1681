-- uses: gold_by_version
WITH steps AS (
    SELECT
        *,
        lag(place + 1) OVER life IS DISTINCT FROM place AS inserted,
        lag(content) OVER life IS DISTINCT FROM content AS differs
    FROM (
        SELECT version_no, struct_pack(*COLUMNS(* EXCLUDE (version_no))) AS content
        FROM gold_by_version
    )
    JOIN snapshot_versions USING (version_no)
    WINDOW life AS (PARTITION BY content.decision_id ORDER BY place)
)
SELECT
    unnest(arg_max(content, place)),
    max(version_no) FILTER (inserted) AS inserted_version,
    max(version_no) FILTER (inserted OR differs) AS changed_version
FROM steps
GROUP BY content.decision_id
HAVING bool_or(is_latest)
