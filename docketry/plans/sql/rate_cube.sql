-- uses: gold_decisions
SELECT
    grouping(area, body, class_group, month)::INTEGER AS rolled_up,
    area,
    body,
    class_group,
    month,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single,
    (2000 * n_single + n_decisions) // (2 * n_decisions) / 10 AS pct_single
FROM gold_decisions
GROUP BY CUBE (area, body, class_group, month)
HAVING count(*) > 0
