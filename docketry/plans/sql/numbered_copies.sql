-- Every record with its decision id, and its place among the copies from either end in time.
SELECT
    * EXCLUDE (text_rank),
    row_number() OVER (PARTITION BY version_no, decision_id ORDER BY _ingested_at, text_rank)
        AS copy_no,
    row_number() OVER (PARTITION BY version_no, decision_id ORDER BY _ingested_at DESC, text_rank)
        AS recency_no
FROM (
    SELECT
        regexp_replace(_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS decision_id,
        *,
        rank() OVER (
            ORDER BY _id, coddoc, numproccnj, numantigo, classe, descrtipdoc, codorgjulg,
                nomeorgjulg, codmagrel, dthrmov, dthrpubl, _source_file, _file_hash
        ) AS text_rank
    FROM decisions
)
