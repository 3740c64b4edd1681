-- uses: attributed_decisions
SELECT
    body,
    decision_year,
    sum(n)::BIGINT AS n_decisions,
    count(*) AS n_judges,
    median(n) AS median_load,
    first(judge_code ORDER BY n DESC, judge_code) AS top_judge,
    max(n) / n_decisions AS top_share,
    sum(n * n) / (n_decisions * n_decisions) AS concentration
FROM (
    SELECT body, year(decision_date)::INTEGER AS decision_year, judge_code, count(*) AS n
    FROM attributed_decisions
    GROUP BY ALL
)
GROUP BY body, decision_year
