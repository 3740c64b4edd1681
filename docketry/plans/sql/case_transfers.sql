-- uses: gold_decisions
WITH steps AS (
    SELECT
        case_number,
        lag(body) OVER in_order AS from_body,
        body AS to_body,
        decision_date - lag(decision_date) OVER in_order AS n_days
    FROM gold_decisions
    WHERE body <> '' AND regexp_full_match(case_number, '\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}')
    WINDOW in_order AS (PARTITION BY case_number ORDER BY decision_date, decision_id)
)
SELECT
    from_body,
    to_body,
    count(*) AS n_steps,
    count(DISTINCT case_number) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY from_body) AS share,
    median(n_days) AS median_days
FROM steps
WHERE from_body IS NOT NULL
GROUP BY from_body, to_body
