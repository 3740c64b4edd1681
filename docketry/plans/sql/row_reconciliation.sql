-- uses: loaded_copies
SELECT
    _source_file,
    count(*) AS n_raw,
    count(*) FILTER (copy_no > 1) AS n_duplicates,
    count(*) FILTER (copy_no = 1 AND reject_reason IS NULL) AS n_valid,
    count(*) FILTER (copy_no = 1 AND reject_reason = 'DATA_MOVIMENTO_INVALIDA') AS n_bad_date,
    count(*) FILTER (copy_no = 1 AND reject_reason = 'TIPO_DECISAO_DESCONHECIDO') AS n_bad_type,
    count(*) FILTER (copy_no = 1 AND reject_reason = 'CLASSE_VAZIA') AS n_no_class,
    count(*) FILTER (copy_no = 1 AND reject_reason = 'CAMARA_FORA_DO_DEPARA') AS n_unmapped
FROM loaded_copies
GROUP BY _source_file
