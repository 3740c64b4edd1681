-- uses: rate_cube
SELECT
    class_group, area, n_decisions, pct_single,
    row_number() OVER (ORDER BY class_group, pct_single DESC, area)::INTEGER AS sort_pos
FROM rate_cube
WHERE rolled_up = 5
