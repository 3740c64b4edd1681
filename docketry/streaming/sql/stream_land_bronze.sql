-- uses: csv_records
SELECT
    file_id,
    count(_file_hash) AS n_records,
    sum(length(concat(
        _id, coddoc, numproccnj, numantigo, classe, descrtipdoc, codorgjulg, nomeorgjulg,
        codmagrel, dthrmov, dthrpubl
    )))::BIGINT AS n_chars,
    count(_file_hash) FILTER (coalesce(dthrmov, '') = '') AS n_blank_dates
FROM export_files LEFT JOIN csv_records USING (file_id)
GROUP BY file_id
