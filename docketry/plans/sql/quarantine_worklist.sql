-- uses: loaded_copies, gold_decisions
SELECT
    decision_id,
    case_number,
    reject_reason,
    CASE
        WHEN decision_date IS NULL THEN dthrmov
        WHEN decision_type IS NULL THEN descrtipdoc
        WHEN case_class IS NULL THEN classe
        ELSE nomeorgjulg
    END AS faulty_value,
    _source_file,
    (
        SELECT count(*) FROM loaded_copies later
        WHERE later.decision_id = kept.decision_id AND later._ingested_at > kept._ingested_at
    ) AS n_later_copies,
    (
        SELECT count(*) FROM gold_decisions gold
        WHERE gold.case_number = kept.case_number
            AND regexp_full_match(gold.case_number, '\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}')
    ) AS n_case_published
FROM loaded_copies kept
WHERE copy_no = 1 AND reject_reason IS NOT NULL
