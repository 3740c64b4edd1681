-- uses: body_months
SELECT
    body,
    month,
    sum(n) FILTER (age = 0)::BIGINT AS n_decisions,
    sum(n) FILTER (age < 12)::BIGINT AS n_trailing,
    sum(single) FILTER (age < 12) / n_trailing AS rate_trailing,
    coalesce(sum(n) FILTER (age >= 12), 0)::BIGINT AS n_prior,
    sum(single) FILTER (age >= 12) / n_prior AS rate_prior
FROM (
    SELECT body, m.month, past.n, past.single, date_diff('month', past.day, m.day) AS age
    FROM body_months m JOIN body_months past USING (body)
)
WHERE age BETWEEN 0 AND 23
GROUP BY body, month
