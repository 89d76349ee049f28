-- The target after a sync that does not compare source_time.
WITH source AS (
    SELECT * FROM (
        SELECT * EXCLUDE (source_time), max(source_time) AS source_time FROM customers GROUP BY ALL
    )
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
written AS (
    SELECT *, TIMESTAMP '2024-06-01' AS inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
           'inserted' AS operation, false AS is_deleted
    FROM source ANTI JOIN customers_target USING (customer_id)
    UNION ALL
    SELECT s.*, t.inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
           'updated' AS operation, false AS is_deleted
    FROM source s JOIN customers_target t USING (customer_id)
    WHERE t.is_deleted
        OR (s.first_name, s.last_name, s.email, s.phone_number, s.address)
        IS DISTINCT FROM
           (t.first_name, t.last_name, t.email, t.phone_number, t.address)
    UNION ALL
    SELECT * REPLACE (
        TIMESTAMP '2024-06-01' AS updated_time, 'deleted' AS operation, true AS is_deleted
    )
    FROM customers_target t ANTI JOIN customers USING (customer_id)
    WHERE NOT t.is_deleted
),
synced AS (
    SELECT * FROM customers_target ANTI JOIN written USING (customer_id)
    UNION ALL
    SELECT * FROM written
)
SELECT * FROM synced
