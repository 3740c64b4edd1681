-- uses: rate_cube
SELECT
    body, area, n_decisions, pct_single,
    row_number() OVER (ORDER BY pct_single DESC, n_decisions DESC, body NULLS LAST, area)::INTEGER
        AS sort_pos
FROM rate_cube
WHERE rolled_up = 3
