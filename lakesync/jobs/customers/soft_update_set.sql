-- The sound source rows in which a value of the target gives way to another.
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM customers)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT s.*, t.inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
       'updated' AS operation, false AS is_deleted
FROM source s JOIN customers_target t USING (customer_id)
WHERE s.first_name <> t.first_name OR s.last_name <> t.last_name
    OR s.email <> t.email OR s.phone_number <> t.phone_number
    OR s.address <> t.address OR s.source_time <> t.source_time
