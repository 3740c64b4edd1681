-- uses: loaded_copies
SELECT case_class, count(*) AS n_rows, class_group FROM loaded_copies GROUP BY ALL
