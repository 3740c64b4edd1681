-- uses: treated_decisions
WITH sizes AS (
    SELECT
        (SELECT count(*) FROM raw_chambers) AS chambers,
        (SELECT count(*) FROM raw_decisions) AS decisions,
        count(*) AS treated,
        count(reject_reason) AS rejected
    FROM treated_decisions
)
SELECT listing.*
FROM sizes, LATERAL (
    VALUES
        ('loaded', 'raw', 'chambers', chambers, 1),
        ('loaded', 'raw', 'decisions', decisions, 2),
        ('loaded', 'bronze', '', 0, 3),
        ('loaded', 'silver', '', 0, 4),
        ('loaded', 'gold', '', 0, 5),
        ('built', 'raw', 'chambers', chambers, 1),
        ('built', 'raw', 'decisions', decisions, 2),
        ('built', 'bronze', 'chambers', chambers, 3),
        ('built', 'bronze', 'decisions', decisions, 4),
        ('built', 'silver', 'crosswalk', chambers, 5),
        ('built', 'silver', 'quarantine', rejected, 6),
        ('built', 'silver', 'treated', treated, 7),
        ('built', 'silver', 'valid', treated - rejected, 8),
        ('built', 'gold', 'decisions', treated - rejected, 9)
) AS listing (stage, layer, table_name, n_rows, sort_pos)
