-- Position and filled values of every column, in each source and its target.
WITH counts AS (
    SELECT 'claims_stage' AS target_table, 'source' AS side, 'claims' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM claims) ON COLUMNS(*))
    UNION ALL
    SELECT 'claims_stage', 'target', 'claims_stage', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM claims_stage) ON COLUMNS(*))
    UNION ALL
    SELECT 'customers_target', 'source', 'customers', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'customers_target', 'target', 'customers_target', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customers_target) ON COLUMNS(*))
    UNION ALL
    SELECT 'claim_classes_stage', 'source', 'claim_classes', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM claim_classes) ON COLUMNS(*))
    UNION ALL
    SELECT 'claim_classes_stage', 'target', 'claim_classes_stage', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM claim_classes_stage) ON COLUMNS(*))
)
SELECT target_table, column_name,
       if(count(*) = 2, 'both', min(side) || '_only') AS presence,
       max(ordinal_position) FILTER (side = 'source') AS source_position,
       max(ordinal_position) FILTER (side = 'target') AS target_position,
       max(value) FILTER (side = 'source') AS source_filled,
       max(value) FILTER (side = 'target') AS target_filled
FROM counts c
JOIN information_schema.columns i ON i.table_name = c.table_name AND i.column_name = c.name
GROUP BY target_table, column_name
