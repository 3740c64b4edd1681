-- The source columns and lineage of every record in the archived CSV files.
-- uses: csv_lines
SELECT
    file_id,
    delivered_at,
    field['_id'] AS _id,
    field['coddoc'] AS coddoc,
    field['numproccnj'] AS numproccnj,
    field['numantigo'] AS numantigo,
    field['classe'] AS classe,
    field['descrtipdoc'] AS descrtipdoc,
    field['codorgjulg'] AS codorgjulg,
    field['nomeorgjulg'] AS nomeorgjulg,
    field['codmagrel'] AS codmagrel,
    field['dthrmov'] AS dthrmov,
    field['dthrpubl'] AS dthrpubl,
    file_name AS _source_file,
    fingerprint AS _file_hash,
    strftime(delivered_at, '%Y-%m-%dT%H:%M:%S+00:00') AS _ingested_at
FROM (
    SELECT record.*, MAP([lower(name) FOR name IN header.fields], record.fields) AS field
    FROM csv_lines record
    JOIN csv_lines header USING (file_id)
    WHERE header.line_no = 1 AND record.line_no > 1
)
