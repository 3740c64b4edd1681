-- The treated decisions of each preserved version.
-- uses: preserved_decisions AS decisions, preserved_chambers AS chambers, treated_copies
SELECT * FROM treated_copies WHERE copy_no = 1
