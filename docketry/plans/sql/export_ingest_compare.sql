-- The oldest batch, the full one, and the full one again, each as the version that it leaves.
-- uses: export_oldest_batch, export_full_batch
WITH delivered AS (
    SELECT *, TRY_CAST(regexp_extract(dthrmov, '-?[0-9]+') AS BIGINT) AS millis
    FROM (
        SELECT 1 AS round_no, * FROM export_oldest_batch
        UNION ALL
        SELECT unnest([2, 3]), * FROM export_full_batch
    )
),
profiles AS (
    SELECT
        round_no,
        count(_id) AS n_rows,
        count(*) FILTER (descrtipdoc = 'Decisão monocrática') AS n_single,
        max(millis) FILTER (millis BETWEEN 1 AND 253402300799999) AS latest,
        count(_id) - lag(count(_id), 1, 0) OVER (ORDER BY round_no) AS n_new_ids
    FROM (VALUES (1), (2), (3)) numbers (round_no)
    LEFT JOIN delivered USING (round_no)
    GROUP BY round_no
)
SELECT
    round_no,
    CASE WHEN round_no = 1 OR n_new_ids > 0 THEN 'written' ELSE 'unchanged' END AS outcome,
    (count(*) FILTER (round_no > 1 AND n_new_ids > 0) OVER (ORDER BY round_no))::INTEGER
        AS version_no,
    n_rows,
    n_single,
    strftime(make_timestamp(1000 * latest), '%d/%m/%Y') AS latest_date,
    n_new_ids
FROM profiles
