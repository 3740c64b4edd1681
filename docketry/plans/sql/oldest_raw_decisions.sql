SELECT *
FROM raw_decisions
QUALIFY 4 * (count(*) OVER () - 1) >= 5 * (
    rank() OVER (ORDER BY coalesce(TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT), 0)) - 1
)
