-- uses: rate_cube
SELECT
    class_group,
    month,
    row_number() OVER (
        PARTITION BY class_group, month ORDER BY n_single / n_decisions DESC, n_decisions DESC, body
    )::INTEGER AS place,
    body,
    n_decisions,
    n_single,
    n_single / n_decisions AS rate
FROM rate_cube
WHERE rolled_up = 8 AND body <> '' AND n_decisions >= 3
QUALIFY place <= 3
