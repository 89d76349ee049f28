-- The claims without a live customer.
SELECT DISTINCT claim_id, customer_id, paid_amount,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN is_deleted THEN 'deleted_customer' ELSE 'unknown_customer' END AS problem,
       updated_time AS customer_deleted_time
FROM claims LEFT JOIN customers_target USING (customer_id)
WHERE is_deleted IS DISTINCT FROM false
