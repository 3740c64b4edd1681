-- uses: loaded_cleaned
SELECT
    strftime(decision_date, '%Y-%m') AS month,
    count(*) AS n_rows,
    count(*) FILTER (delay > 7) AS n_late,
    count(*) FILTER (delay > 90) AS n_very_late,
    max(delay)::INTEGER AS max_delay_days,
    max(_ingested_at) AS last_loaded_at
FROM (SELECT *, _ingested_at::DATE - decision_date AS delay FROM loaded_cleaned)
WHERE decision_date IS NOT NULL
GROUP BY ALL
