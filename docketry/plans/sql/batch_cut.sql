SELECT
    quantile_cont(coalesce(TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT), 0), 0.8)
        AS time_ms,
    count(*) AS n_rows
FROM court_extract
HAVING n_rows > 0
