-- The raw decisions twice: version 0 for the oldest crosswalk and 1 for the newest.
SELECT *, unnest([0, 1]) AS version_no FROM raw_decisions
