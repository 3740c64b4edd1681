SELECT * FROM raw_decisions
