-- uses: attributed_decisions
SELECT
    body,
    judge_code,
    n AS n_decisions,
    body_n - n AS n_peers,
    single / n AS rate,
    (body_single - single) / nullif(n_peers, 0) AS peer_rate,
    CASE WHEN n_peers > 0 AND p NOT IN (0, 1)
        THEN (rate - peer_rate) / sqrt(p * (1 - p) * (1 / n + 1 / n_peers))
    END AS z_score
FROM (
    SELECT body, judge_code, count(*) AS n, sum(is_single_judge) AS single
    FROM attributed_decisions GROUP BY ALL
)
JOIN (
    SELECT body, count(*) AS body_n, sum(is_single_judge) AS body_single, avg(is_single_judge) AS p
    FROM attributed_decisions GROUP BY ALL
) USING (body)
