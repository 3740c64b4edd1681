-- uses: delivery_outcomes
SELECT source_name, delivered_at, fingerprint, outcome, version_no, n_rows FROM delivery_outcomes
