-- The gold table of each preserved version.
-- uses: treated_by_version
SELECT
    version_no, decision_id, case_number, decision_date, month, body, area, from_legacy_name,
    case_class, class_group, decision_type, is_single_judge, judge_code
FROM treated_by_version
WHERE reject_reason IS NULL
