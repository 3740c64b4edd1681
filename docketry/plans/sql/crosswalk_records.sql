-- uses: crosswalk_documents
SELECT
    record ->> 'camara_atual' AS camara_atual,
    record ->> 'area' AS area,
    record ->> 'antiga_camara_civel' AS antiga_camara_civel,
    record ->> 'nome_antigo' AS nome_antigo,
    file_name AS _source_file,
    fingerprint AS _file_hash,
    strftime(delivered_at, '%Y-%m-%dT%H:%M:%S+00:00') AS _ingested_at
FROM (SELECT *, unnest(records) AS record FROM crosswalk_documents)
