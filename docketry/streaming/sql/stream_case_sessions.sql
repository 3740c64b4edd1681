-- uses: loaded_cleaned
WITH gaps AS (
    SELECT
        *,
        decision_date - lag(decision_date) OVER (PARTITION BY case_number ORDER BY decision_date)
            AS gap
    FROM loaded_cleaned
    WHERE decision_date IS NOT NULL AND case_number <> ''
)
SELECT
    case_number,
    min(decision_date) AS first_date,
    max(decision_date) AS last_date,
    count(*) AS n_rows,
    count(*) FILTER (decision_type = 'MONOCRATICA') AS n_single
FROM (
    SELECT
        *,
        count(*) FILTER (gap > 90) OVER (PARTITION BY case_number ORDER BY decision_date) AS burst
    FROM gaps
)
GROUP BY case_number, burst
