-- uses: attributed_decisions
WITH gaps AS (
    SELECT
        *,
        decision_date
            - lag(decision_date) OVER (PARTITION BY judge_code, body ORDER BY decision_date) AS gap
    FROM attributed_decisions
)
SELECT
    judge_code,
    body,
    min(decision_date) AS first_date,
    max(decision_date) AS last_date,
    count(*) AS n_decisions,
    sum(is_single_judge)::BIGINT AS n_single
FROM (
    SELECT
        *,
        count(*) FILTER (gap > 180) OVER (PARTITION BY judge_code, body ORDER BY decision_date)
            AS spell
    FROM gaps
)
GROUP BY judge_code, body, spell
