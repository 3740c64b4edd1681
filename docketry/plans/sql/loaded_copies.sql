-- Every raw record, treated with the raw crosswalk.
-- uses: loaded_decisions AS decisions, loaded_chambers AS chambers, treated_copies
SELECT * FROM treated_copies
