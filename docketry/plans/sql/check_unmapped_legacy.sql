-- uses: valid_decisions
SELECT body, count(*) AS n_decisions
FROM valid_decisions
WHERE ends_with(body, 'CAMARA CIVEL')
GROUP BY ALL
