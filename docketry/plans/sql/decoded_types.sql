-- uses: loaded_cleaned
SELECT descrtipdoc, count(*) AS n_rows, decision_type FROM loaded_cleaned GROUP BY ALL
