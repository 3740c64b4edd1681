-- Decisions, cases and judges per year and area.
-- uses: gold_decisions
SELECT
    CAST(year(decision_date) AS INTEGER) AS decision_year,
    area,
    count(*) AS n_decisions,
    count(DISTINCT nullif(case_number, '')) AS n_cases,
    count(DISTINCT judge_code) AS n_judges,
    count(*) FILTER (WHERE from_legacy_name) AS n_legacy
FROM gold_decisions
GROUP BY ALL
