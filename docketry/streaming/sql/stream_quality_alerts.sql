-- uses: loaded_cleaned
SELECT
    window_start,
    count(*) AS n_rows,
    n_rows - count(decision_date) AS n_bad_date,
    n_rows - count(decision_type) AS n_bad_type,
    n_rows - count(case_class) AS n_no_class,
    n_rows - count(decision_date::VARCHAR || decision_type || case_class) AS n_faulty,
    100 * n_faulty > 3 * n_rows AS alert
FROM (
    SELECT *, _ingested_at::DATE - unnest(range(7))::INTEGER AS window_start FROM loaded_cleaned
)
GROUP BY window_start
