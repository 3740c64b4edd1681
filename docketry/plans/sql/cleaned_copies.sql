-- Every record, copies included, with its cleaned fields.
-- uses: numbered_copies
WITH parts AS (
    SELECT
        *,
        regexp_replace(numproccnj, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS case_number,
        regexp_replace(classe, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS trimmed_class,
        regexp_replace(nomeorgjulg, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS trimmed_body,
        regexp_replace(descrtipdoc, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS trimmed_type,
        regexp_extract(coddoc, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS doc_digits,
        regexp_extract(codmagrel, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS judge_digits,
        regexp_extract(dthrmov, '-?[0-9]+') AS digits,
        TRY_CAST(digits AS BIGINT) AS millis
    FROM numbered_copies
)
SELECT
    * EXCLUDE (trimmed_class, trimmed_body, trimmed_type, doc_digits, judge_digits),
    TRY_CAST(doc_digits AS BIGINT) AS doc_code,
    TRY_CAST(judge_digits AS INTEGER) AS judge_code,
    nullif(upper(strip_accents(regexp_replace(trimmed_class, '[ \t\n\f\r]+', ' ', 'g'))), '')
        AS case_class,
    upper(strip_accents(regexp_replace(trimmed_body, '[ \t\n\f\r]+', ' ', 'g'))) AS body_original,
    CASE upper(strip_accents(trimmed_type))
        WHEN 'ACORDAO' THEN 'ACORDAO'
        WHEN 'DECISAO MONOCRATICA' THEN 'MONOCRATICA'
    END AS decision_type,
    CASE
        WHEN millis BETWEEN 1 AND 253402300799999
        THEN make_timestamp((millis - 10800000) * 1000)::DATE
    END AS decision_date
FROM parts
