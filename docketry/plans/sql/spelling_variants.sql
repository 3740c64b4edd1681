-- uses: loaded_cleaned
SELECT
    *,
    count(*) OVER (PARTITION BY column_name, normalised) AS n_spellings,
    first(spelling) OVER (PARTITION BY column_name, normalised ORDER BY n_rows DESC, spelling)
        AS usual_spelling
FROM (
    SELECT 'classe' AS column_name, classe AS spelling, case_class AS normalised, count(*) AS n_rows
    FROM loaded_cleaned GROUP BY ALL
    UNION ALL
    SELECT 'nomeorgjulg', nomeorgjulg, body_original, count(*) FROM loaded_cleaned GROUP BY ALL
)
WHERE normalised <> ''
