SELECT
    case_number,
    n_rows,
    CASE
        WHEN case_number = '' THEN 'missing'
        WHEN digits IS NULL THEN 'malformed'
        WHEN (digits[1:7] || digits[10:20] || digits[8:9])::HUGEINT % 97 = 1 THEN 'ok'
        ELSE 'bad_check'
    END AS status,
    digits[10:13]::INTEGER AS filing_year,
    digits[17:20] AS origin_code
FROM (
    SELECT
        *,
        if(
            regexp_full_match(case_number, '\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}'),
            translate(case_number, '-.', ''),
            NULL
        ) AS digits
    FROM (
        SELECT
            regexp_replace(coalesce(numproccnj, ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS case_number,
            count(*) AS n_rows
        FROM raw_decisions
        GROUP BY ALL
    )
)
