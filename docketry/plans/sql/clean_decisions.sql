-- uses: loaded_cleaned
SELECT
    decision_id, doc_code, case_number, case_class, decision_type, decision_date, body_original,
    judge_code
FROM loaded_cleaned
WHERE copy_no = 1
