-- The target rows that break each rule for audit columns.
SELECT customer_id, 'time_order' AS violation FROM customers_target
WHERE updated_time < inserted_time
UNION ALL
SELECT customer_id, 'future_time' FROM customers_target
WHERE inserted_time > TIMESTAMP '2024-06-01' OR updated_time > TIMESTAMP '2024-06-01'
UNION ALL
SELECT customer_id, 'unknown_operation' FROM customers_target
WHERE operation NOT IN ('inserted', 'updated', 'deleted')
UNION ALL
SELECT customer_id, 'flag_mismatch' FROM customers_target
WHERE is_deleted <> (operation = 'deleted')
UNION ALL
SELECT customer_id, 'touched_insert' FROM customers_target
WHERE operation = 'inserted' AND inserted_time <> updated_time
