-- The target without its tombstones, and twice whole.
SELECT 'table' AS reading, * FROM customers_target WHERE NOT is_deleted
UNION ALL SELECT 'version_0', * FROM customers_target
UNION ALL SELECT 'clone', * FROM customers_target
