-- The live target rows whose id the source lacks, as tombstones.
SELECT * REPLACE (
    TIMESTAMP '2024-06-01' AS updated_time, 'deleted' AS operation, true AS is_deleted
)
FROM customers_target t ANTI JOIN customers USING (customer_id)
WHERE NOT t.is_deleted
