-- The records of each archived CSV file as lists of fields; line 1 is the header.
SELECT
    * EXCLUDE (line),
    [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT
            * EXCLUDE (file_text),
            left(sha256(file_text), 16) AS fingerprint,
            regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+') AS lines
        FROM export_files
    )
)
