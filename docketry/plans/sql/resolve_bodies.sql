-- uses: loaded_copies
SELECT decision_id, body_original, lookup_key, body, area, from_legacy_name, unmapped
FROM loaded_copies
WHERE copy_no = 1
