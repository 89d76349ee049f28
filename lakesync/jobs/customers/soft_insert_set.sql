-- The sound source rows whose id the target lacks.
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM customers)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT *, TIMESTAMP '2024-06-01' AS inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
       'inserted' AS operation, false AS is_deleted
FROM source ANTI JOIN customers_target USING (customer_id)
