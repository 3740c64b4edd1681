-- uses: gold_decisions
SELECT
    judge_code,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single,
    floor(1000 * n_single / n_decisions + 0.5) / 10 AS pct_single
FROM gold_decisions
GROUP BY judge_code
