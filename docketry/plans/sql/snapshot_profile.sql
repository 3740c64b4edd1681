SELECT
    version_no,
    count(*) AS n_rows,
    count(*) FILTER (descrtipdoc = 'Decisão monocrática') AS n_single,
    strftime(
        make_timestamp(1000 * max(millis) FILTER (millis BETWEEN 1 AND 253402300799999)), '%d/%m/%Y'
    ) AS latest_date
FROM (
    SELECT *, TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT) AS millis
    FROM decision_snapshots
)
GROUP BY version_no
