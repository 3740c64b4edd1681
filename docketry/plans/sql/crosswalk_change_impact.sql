-- uses: decisions_for_both_crosswalks AS decisions, oldest_and_newest_chambers AS chambers
-- uses: treated_copies
WITH outcomes AS (
    SELECT version_no, decision_id, body, area, reject_reason IS NULL AS is_valid
    FROM treated_copies
    WHERE copy_no = 1
)
SELECT
    o.body AS old_body, n.body AS new_body, o.area AS old_area, n.area AS new_area,
    o.is_valid AS old_valid, n.is_valid AS new_valid, count(*) AS n_decisions
FROM outcomes o
JOIN outcomes n ON o.decision_id = n.decision_id AND o.version_no < n.version_no
WHERE (o.body, o.area, o.is_valid) IS DISTINCT FROM (n.body, n.area, n.is_valid)
GROUP BY ALL
