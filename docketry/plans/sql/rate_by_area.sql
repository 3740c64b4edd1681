-- uses: rate_cube
SELECT
    area, n_decisions, n_single, pct_single,
    row_number() OVER (ORDER BY pct_single DESC, area)::INTEGER AS sort_pos
FROM rate_cube
WHERE rolled_up = 7
