-- The decisions of each named body in each month.
-- uses: gold_decisions
SELECT body, month, min(decision_date) AS day, count(*) AS n, sum(is_single_judge) AS single
FROM gold_decisions
WHERE body <> ''
GROUP BY ALL
