-- The gold rows whose judge and body are both known.
-- uses: gold_decisions
SELECT * FROM gold_decisions WHERE judge_code IS NOT NULL AND body <> ''
