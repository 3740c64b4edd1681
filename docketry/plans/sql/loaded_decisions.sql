-- The raw decisions as a single version, the form in which the shared steps take them.
SELECT *, 0 AS version_no FROM raw_decisions
