-- uses: treated_decisions
SELECT * FROM treated_decisions WHERE reject_reason IS NOT NULL
