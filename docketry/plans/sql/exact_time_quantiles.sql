SELECT
    unnest(range(10, 100, 10))::INTEGER AS percent_point,
    unnest(quantile_cont(millis::DOUBLE, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS time_ms,
    count(*) AS n_rows
FROM (
    SELECT coalesce(TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT), 0) AS millis
    FROM raw_decisions
)
HAVING count(*) > 0
