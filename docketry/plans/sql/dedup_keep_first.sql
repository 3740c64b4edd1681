-- uses: loaded_decisions AS decisions, numbered_copies
SELECT * EXCLUDE (version_no, copy_no, recency_no) FROM numbered_copies WHERE copy_no = 1
