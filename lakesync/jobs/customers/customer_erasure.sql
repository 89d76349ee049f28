-- Per table and customer: the rows before and after the erasure, and those that still hold personal text.
WITH erased AS (
    SELECT customer_id, true AS is_erased FROM customers_target ANTI JOIN customers USING (customer_id) WHERE is_deleted
),
stored AS (
    SELECT 'customers_target' AS table_name, * FROM customers_target
    UNION ALL BY NAME SELECT 'customer_snapshots' AS table_name, * FROM customer_snapshots
    UNION ALL BY NAME SELECT 'customer_feed' AS table_name, * FROM customer_feed
    UNION ALL BY NAME SELECT 'claims_stage' AS table_name, customer_id, claimant_name, notes FROM claims_stage
    UNION ALL BY NAME
    SELECT 'claims_stage_deleted_rows' AS table_name, customer_id, claimant_name, notes FROM claims_stage_deleted_rows
)
SELECT table_name, customer_id, count(*) AS rows_before,
    count(*) FILTER (is_erased IS NULL OR table_name LIKE 'claims%') AS rows_after,
    count(coalesce(first_name, last_name, email, phone_number, address, claimant_name, notes))
        FILTER (is_erased IS NULL) AS personal_rows
FROM stored LEFT JOIN erased USING (customer_id)
GROUP BY table_name, customer_id
