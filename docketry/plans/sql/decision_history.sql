-- uses: preserved_decisions AS decisions, cleaned_copies, snapshot_versions
WITH states AS (
    SELECT
        decision_id, version_no, place, is_latest,
        struct_pack(case_class, decision_type, decision_date, body_original, judge_code) AS state
    FROM cleaned_copies JOIN snapshot_versions USING (version_no)
    WHERE copy_no = 1
),
marked AS (
    SELECT *, lag((place + 1, state)) OVER life IS DISTINCT FROM (place, state) AS starts
    FROM states
    WINDOW life AS (PARTITION BY decision_id ORDER BY place)
)
SELECT
    decision_id,
    min(version_no) AS from_version,
    max(version_no) AS to_version,
    bool_or(is_latest) AS is_current,
    unnest(any_value(state))
FROM (SELECT *, count_if(starts) OVER (PARTITION BY decision_id ORDER BY place) AS run FROM marked)
GROUP BY decision_id, run
