-- uses: body_months
WITH candidates AS (
    SELECT
        body,
        m.month AS change_month,
        sum(o.n) FILTER (o.month < m.month)::BIGINT AS n_before,
        sum(o.n) FILTER (o.month >= m.month)::BIGINT AS n_after,
        sum(o.single) FILTER (o.month < m.month) / n_before AS rate_before,
        sum(o.single) FILTER (o.month >= m.month) / n_after AS rate_after,
        n_before * n_after / (n_before + n_after) * pow(rate_before - rate_after, 2) AS score
    FROM body_months m JOIN body_months o USING (body)
    GROUP BY body, m.month
    HAVING n_before >= 10 AND n_after >= 10
)
SELECT DISTINCT ON (body) *
FROM (SELECT * FROM candidates QUALIFY score >= (1 - 1e-12) * max(score) OVER (PARTITION BY body))
ORDER BY change_month
