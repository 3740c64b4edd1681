-- uses: loaded_copies
SELECT body_original, count(*) AS n_rows, from_legacy_name, body FROM loaded_copies GROUP BY ALL
