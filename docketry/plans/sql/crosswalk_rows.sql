-- The cleaned crosswalk of each version.
WITH trimmed AS (
    SELECT
        version_no,
        regexp_replace(camara_atual, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS current_name,
        regexp_replace(area, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS area,
        regexp_extract(antiga_camara_civel, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS digits,
        regexp_replace(nome_antigo, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS former_name
    FROM chambers
)
SELECT
    version_no,
    upper(strip_accents(current_name)) AS chamber,
    upper(area) AS area,
    TRY_CAST(digits AS INTEGER) AS legacy_number,
    upper(strip_accents(former_name)) AS legacy_name
FROM trimmed
