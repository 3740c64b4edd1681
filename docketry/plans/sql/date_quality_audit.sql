-- uses: loaded_cleaned
SELECT
    strftime(_ingested_at, '%Y-%m') AS load_month,
    CASE
        WHEN coalesce(digits, '') = '' THEN 'no_number'
        WHEN regexp_full_match(digits, '-.*|0+') THEN 'not_positive'
        WHEN decision_date IS NULL THEN 'overflow'
        WHEN year(decision_date) < 1990 THEN 'too_early'
        WHEN make_timestamp(millis * 1000) > _ingested_at THEN 'after_load'
        WHEN make_timestamp(millis * 1000)::DATE <> decision_date THEN 'day_shift'
        ELSE 'plain'
    END AS verdict,
    count(*) AS n_rows,
    min(decision_date) AS first_date,
    max(decision_date) AS last_date
FROM loaded_cleaned
GROUP BY ALL
