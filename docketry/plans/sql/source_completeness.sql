-- uses: loaded_copies
SELECT
    e._id,
    CASE
        WHEN count(copy_no) = 0 THEN 'missing'
        WHEN count(c.reject_reason) FILTER (copy_no = 1) > 0 THEN 'quarantined'
        ELSE 'published'
    END AS status,
    max(c.reject_reason) FILTER (copy_no = 1) AS reject_reason,
    count(copy_no) AS n_raw_rows,
    min(_ingested_at) AS first_loaded_at
FROM court_extract e
LEFT JOIN loaded_copies c ON decision_id = regexp_replace(e._id, '^\p{Zs}+|\p{Zs}+$', '', 'g')
GROUP BY e._id
