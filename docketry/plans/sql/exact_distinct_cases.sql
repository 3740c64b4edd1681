-- uses: gold_decisions
SELECT
    coalesce(g.area, 'ALL') AS area,
    coalesce(g.month, 'ALL') AS month,
    count(*) AS n_decisions,
    count(DISTINCT case_number) AS n_cases
FROM gold_decisions g
WHERE case_number <> ''
GROUP BY ROLLUP (g.area, g.month)
