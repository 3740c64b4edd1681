-- Each rejected decision with the raw value to correct and the file it came in. Later copies may
-- already hold the correction, and published decisions of the same case show what it should be.
WITH copies AS (
    SELECT regexp_replace(_id, r'\A\p{Zs}+|\p{Zs}+\z', '') AS decision_id, * FROM bronze.decisions
),
first_copies AS (
    SELECT *
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY decision_id
                ORDER BY
                    _ingested_at, _id, coddoc NULLS LAST, numproccnj NULLS LAST,
                    numantigo NULLS LAST, classe NULLS LAST, descrtipdoc NULLS LAST,
                    codorgjulg NULLS LAST, nomeorgjulg NULLS LAST, codmagrel NULLS LAST,
                    dthrmov NULLS LAST, dthrpubl NULLS LAST, _source_file
            ) AS copy_no
        FROM copies
    )
    WHERE copy_no = 1
),
later_copies AS (
    SELECT decision_id, sum(n_rows) - min_by(n_rows, _ingested_at) AS n_later_copies
    FROM (SELECT decision_id, _ingested_at, count(*) AS n_rows FROM copies GROUP BY ALL)
    GROUP BY decision_id
),
published_cases AS (
    SELECT case_number, count(*) AS n_published
    FROM gold.decisions
    WHERE case_number RLIKE r'\A[0-9]{7}-[0-9]{2}\.[0-9]{4}\.[0-9]\.[0-9]{2}\.[0-9]{4}\z'
    GROUP BY case_number
),
-- A mass case is cut into slices, so that no task has to join all its decisions.
rejected AS (SELECT *, pmod(xxhash64(decision_id), 4096) AS slice FROM silver.quarantine),
case_slices AS (
    SELECT *
    FROM (SELECT DISTINCT case_number, slice FROM rejected)
    JOIN published_cases USING (case_number)
)
SELECT
    decision_id,
    case_number,
    reject_reason,
    CASE reject_reason
        WHEN 'DATA_MOVIMENTO_INVALIDA' THEN dthrmov
        WHEN 'TIPO_DECISAO_DESCONHECIDO' THEN descrtipdoc
        WHEN 'CLASSE_VAZIA' THEN classe
        WHEN 'CAMARA_FORA_DO_DEPARA' THEN nomeorgjulg
    END AS faulty_value,
    _source_file,
    n_later_copies,
    coalesce(n_published, 0) AS n_case_published
FROM rejected
JOIN first_copies USING (decision_id)
JOIN later_copies USING (decision_id)
LEFT JOIN case_slices USING (case_number, slice)
