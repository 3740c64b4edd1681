-- Decisions, cases and judges per year and area.
SELECT
    year(decision_date) AS decision_year,
    area,
    count(*) AS n_decisions,
    count(DISTINCT nullif(case_number, '')) AS n_cases,
    count(DISTINCT judge_code) AS n_judges,
    count_if(from_legacy_name) AS n_legacy
FROM gold.decisions
GROUP BY ALL
