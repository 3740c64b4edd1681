-- uses: treated_decisions
SELECT reject_reason, count(*) AS n_rows FROM treated_decisions GROUP BY ALL
