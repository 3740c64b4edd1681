-- uses: rate_cube
SELECT
    month, area, n_decisions, pct_single,
    row_number() OVER (ORDER BY month, area DESC)::INTEGER AS sort_pos
FROM rate_cube
WHERE rolled_up = 6
