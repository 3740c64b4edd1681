-- uses: gold_decisions
SELECT
    body,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single,
    fsum(base_rate) AS expected_single,
    n_single / nullif(expected_single, 0) AS observed_to_expected
FROM (
    SELECT *, avg(is_single_judge) OVER (PARTITION BY class_group, year(decision_date)) AS base_rate
    FROM gold_decisions
    WHERE body <> ''
)
GROUP BY body
