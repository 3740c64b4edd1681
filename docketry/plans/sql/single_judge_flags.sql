-- uses: loaded_copies
SELECT decision_type, count(*) AS n_rows, is_single_judge FROM loaded_copies GROUP BY ALL
