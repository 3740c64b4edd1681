-- uses: delivered_decisions AS decisions, delivered_chambers AS chambers, check_failures
SELECT
    area,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single,
    (2000 * n_single + n_decisions) // (2 * n_decisions) / 10 AS pct_single
FROM treated_copies
WHERE copy_no = 1
    AND reject_reason IS NULL
    AND EXISTS (FROM crosswalk_documents WHERE records IS NOT NULL)
    AND NOT EXISTS (FROM check_failures WHERE check_no NOT BETWEEN 12 AND 17)
GROUP BY area
