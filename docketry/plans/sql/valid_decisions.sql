-- uses: treated_decisions
SELECT COLUMNS(lambda name: name <> 'reject_reason')
FROM treated_decisions
WHERE reject_reason IS NULL
