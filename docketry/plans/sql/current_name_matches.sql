-- uses: loaded_copies
SELECT body_original, count(*) AS n_rows, if(lookup_key IS NULL OR unmapped, NULL, body) AS chamber
FROM loaded_copies
GROUP BY ALL
