-- uses: loaded_cleaned
WITH RECURSIVE records AS (
    SELECT DISTINCT case_number, regexp_replace(numantigo, '\D', '', 'g') AS former
    FROM loaded_cleaned
    WHERE regexp_full_match(case_number, '\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}')
),
links AS (
    SELECT DISTINCT a.case_number, b.case_number AS linked
    FROM records a JOIN records b USING (former)
    WHERE trim(former, '0') <> ''
),
reached (case_number, origin) AS (
    SELECT DISTINCT case_number, case_number FROM records
    UNION
    SELECT linked, origin FROM reached JOIN links USING (case_number) WHERE origin < linked
)
SELECT
    case_number,
    min(origin) AS family_id,
    count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY case_number
