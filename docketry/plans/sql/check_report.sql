-- uses: loaded_copies, check_failures
SELECT
    check_no::INTEGER AS check_no,
    check_name,
    count(version_no) AS failures,
    failures = 0 AS passed
FROM unnest([
    'crosswalk.chamber is not null',
    'crosswalk.chamber is unique',
    'crosswalk.area has accepted values',
    'crosswalk.legacy_number is unique',
    'valid.decision_id is not null',
    'valid.decision_id is unique',
    'valid.decision_date is not null',
    'valid.decision_type has accepted values',
    'valid.area has accepted values',
    'valid.class_group has accepted values',
    'valid.body is in the crosswalk if it is a current chamber',
    'quarantine.reject_reason is not null',
    'gold.decision_id is not null',
    'gold.decision_id is unique',
    'gold.area is not null',
    'gold.month is not null',
    'gold.is_single_judge has accepted values',
    'valid.body is no untranslated former name'
]) WITH ORDINALITY AS listed (check_name, check_no)
LEFT JOIN check_failures USING (check_no)
GROUP BY check_no, check_name
