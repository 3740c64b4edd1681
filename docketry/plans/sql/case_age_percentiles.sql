-- uses: gold_decisions
SELECT
    area,
    class_group,
    decision_type,
    count(*) AS n_cases,
    quantile_cont(age, 0.5) AS median_days,
    quantile_cont(age, 0.9) AS p90_days
FROM (
    SELECT *, decision_date - make_date(TRY_CAST(case_number[12:15] AS INTEGER), 1, 1) AS age
    FROM gold_decisions
    WHERE regexp_full_match(case_number, '\d{7}-\d{2}\.(19|[2-9]\d)\d{2}\.\d\.\d{2}\.\d{4}')
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY decision_date, decision_id) = 1
)
WHERE age >= 0
GROUP BY ALL
