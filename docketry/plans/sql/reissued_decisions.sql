-- uses: gold_decisions
SELECT
    decision_id,
    case_number,
    min(decision_id) OVER alike AS first_id,
    count(*) OVER alike AS group_size
FROM gold_decisions
WHERE case_number <> ''
WINDOW alike AS (
    PARTITION BY case_number, decision_date, body, case_class, decision_type, judge_code
)
QUALIFY group_size > 1
