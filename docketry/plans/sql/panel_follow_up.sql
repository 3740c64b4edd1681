-- uses: gold_decisions
SELECT DISTINCT ON (s.decision_id)
    s.decision_id,
    s.case_number,
    s.decision_date,
    p.decision_id AS panel_id,
    p.decision_date AS panel_date,
    (p.decision_date - s.decision_date)::INTEGER AS days_to_panel
FROM gold_decisions s
LEFT JOIN (SELECT * FROM gold_decisions WHERE decision_type = 'ACORDAO') p
    ON p.case_number = s.case_number AND p.decision_date > s.decision_date
WHERE s.is_single_judge = 1
    AND regexp_full_match(s.case_number, '\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}')
ORDER BY panel_date, panel_id
