-- The records of the delivery that made the latest decisions version.
-- uses: csv_records, delivery_outcomes
SELECT *, 0 AS version_no
FROM csv_records
WHERE delivered_at = (
    SELECT max(delivered_at)
    FROM delivery_outcomes
    WHERE source_name = 'decisions' AND outcome = 'written'
)
