-- Every preserved version of the decisions.
SELECT * FROM decision_snapshots
