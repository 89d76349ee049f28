-- Every environment holds every production table in full.
WITH tables AS (
    SELECT 'claims' AS table_name, count(*) AS row_count, 10 AS column_count FROM claims
    UNION ALL
    SELECT 'claim_classes', count(*), 6 FROM claim_classes
    UNION ALL
    SELECT 'class_codes', count(*), 3 FROM class_codes
)
SELECT *, environment = 'clone' AS shares_prod_files
FROM (SELECT unnest(['prod', 'dev', 'clone']) AS environment, * FROM tables)
