-- uses: loaded_copies
SELECT
    if(reject_reason IS NULL, 'accepted', 'quarantine') AS route,
    decision_id, _ingested_at, decision_date, decision_type, class_group, body, area, reject_reason
FROM loaded_copies
