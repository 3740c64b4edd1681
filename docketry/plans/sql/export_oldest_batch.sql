-- A time is at or below the 0.8 quantile when at most 0.8 (n - 1) times lie before it.
-- uses: export_full_batch
SELECT *
FROM export_full_batch
QUALIFY 4 * (count(*) OVER () - 1) >= 5 * (
    rank() OVER (ORDER BY coalesce(TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT), 0)) - 1
)
