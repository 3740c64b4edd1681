-- uses: loaded_decisions AS decisions, numbered_copies
SELECT
    decision_id,
    n_rows,
    n_loads,
    len(variants) AS n_variants,
    coalesce(array_to_string(list_filter(
        ['coddoc', 'numproccnj', 'numantigo', 'classe', 'descrtipdoc', 'codorgjulg', 'nomeorgjulg',
            'codmagrel', 'dthrmov', 'dthrpubl'],
        lambda name, i: list_bool_or([v[i] IS DISTINCT FROM variants[1][i] FOR v IN variants])
    ), ','), '') AS differing_columns
FROM (
    SELECT
        decision_id,
        count(*) AS n_rows,
        count(DISTINCT _ingested_at) AS n_loads,
        list(DISTINCT [coddoc, numproccnj, numantigo, classe, descrtipdoc, codorgjulg, nomeorgjulg,
            codmagrel, dthrmov, dthrpubl]) AS variants
    FROM numbered_copies
    GROUP BY decision_id
    HAVING n_rows > 1
)
