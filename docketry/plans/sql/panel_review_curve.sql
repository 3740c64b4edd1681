-- uses: panel_follow_up, gold_decisions
WITH watched AS (
    SELECT
        area,
        class_group,
        coalesce(panel_date <= DATE '2025-12-31', false) AS is_reviewed,
        CASE WHEN is_reviewed THEN days_to_panel ELSE DATE '2025-12-31' - decision_date END::INTEGER
            AS n_days
    FROM panel_follow_up
    JOIN gold_decisions USING (decision_id, decision_date)
    WHERE decision_date <= DATE '2025-12-31'
),
at_risk AS (
    SELECT *, count(*) OVER (PARTITION BY area, class_group ORDER BY n_days DESC) AS n_at_risk
    FROM watched
)
SELECT
    area,
    class_group,
    n_days,
    n_at_risk,
    count(*) AS n_reviewed,
    1 - product(1 - count(*) / n_at_risk) OVER (PARTITION BY area, class_group ORDER BY n_days)
        AS share_reviewed
FROM at_risk
WHERE is_reviewed
GROUP BY area, class_group, n_days, n_at_risk
