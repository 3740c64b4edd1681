-- Every raw record, cleaned.
-- uses: loaded_decisions AS decisions, cleaned_copies
SELECT * FROM cleaned_copies
