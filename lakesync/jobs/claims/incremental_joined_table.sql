-- Claims joined afresh to the customers after the load, stamped where they differ from the old join.
WITH old_customers AS (
    SELECT customer_id, first_name, last_name, email, address FROM customers_target WHERE NOT is_deleted
),
source AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS variants
    FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)
),
new_customers AS (
    SELECT customer_id, first_name, last_name, email, address FROM source WHERE variants = 1
    UNION ALL SELECT * FROM old_customers WHERE customer_id IN (SELECT customer_id FROM source WHERE variants > 1)
),
old_join AS (
    SELECT claim_id, customer_id, claim_status, paid_amount, first_name, last_name, email, address
    FROM claims_stage LEFT JOIN old_customers USING (customer_id)
),
new_join AS (
    SELECT DISTINCT claim_id, customer_id, claim_status, paid_amount, first_name, last_name, email, address
    FROM claims LEFT JOIN new_customers USING (customer_id)
)
SELECT *, TIMESTAMP '2024-06-01' AS refreshed_time FROM (FROM new_join EXCEPT FROM old_join)
UNION ALL SELECT *, TIMESTAMP '2024-05-31' FROM (FROM new_join INTERSECT FROM old_join)
