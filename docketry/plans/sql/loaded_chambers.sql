-- The raw crosswalk, for the single version of loaded_decisions.
SELECT *, 0 AS version_no FROM raw_chambers
