-- uses: loaded_copies
SELECT
    decision_id, case_number, decision_date, month, body, area, from_legacy_name, case_class,
    class_group, decision_type, is_single_judge, judge_code
FROM loaded_copies
WHERE copy_no = 1 AND reject_reason IS NULL
