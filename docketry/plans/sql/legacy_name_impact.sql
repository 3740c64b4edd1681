-- uses: gold_decisions
SELECT
    year(decision_date)::INTEGER AS decision_year,
    area,
    count(*) AS n_decisions,
    count(*) FILTER (from_legacy_name) AS n_legacy,
    avg(is_single_judge) AS rate_all,
    avg(is_single_judge) FILTER (from_legacy_name) AS rate_legacy,
    avg(is_single_judge) FILTER (NOT from_legacy_name) AS rate_current
FROM gold_decisions
GROUP BY ALL
