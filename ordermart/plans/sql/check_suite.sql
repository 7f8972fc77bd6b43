SELECT * FROM staging_checks
UNION ALL
SELECT * FROM mart_checks
UNION ALL
SELECT * FROM assertion_checks
