-- uses: loaded_copies
SELECT body_original, count(*) AS n_rows, lookup_key FROM loaded_copies GROUP BY ALL
