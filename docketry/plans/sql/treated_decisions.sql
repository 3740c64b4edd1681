-- uses: loaded_copies
SELECT
    decision_id, doc_code, case_number, case_class, class_group, decision_type, decision_date,
    body_original, body, area, from_legacy_name, judge_code, reject_reason
FROM loaded_copies
WHERE copy_no = 1
