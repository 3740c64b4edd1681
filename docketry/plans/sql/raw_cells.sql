-- One row per raw record and source column.
SELECT record_id, _source_file, column_name, value
FROM (SELECT _id AS record_id, * FROM raw_decisions)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        _id, coddoc, numproccnj, numantigo, classe, descrtipdoc, codorgjulg, nomeorgjulg,
        codmagrel, dthrmov, dthrpubl
    )
)
