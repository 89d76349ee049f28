-- Pairs of a vanished and a new id with one name and address.
WITH vanished AS (
    SELECT * FROM customers_target ANTI JOIN customers USING (customer_id) WHERE NOT is_deleted
),
arrived AS (
    SELECT * FROM customers ANTI JOIN customers_target USING (customer_id)
    WHERE customer_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT v.customer_id AS old_customer_id, n.customer_id AS new_customer_id
    FROM vanished v JOIN arrived n
        ON lower(trim(v.first_name, ' ')) = nullif(lower(trim(n.first_name, ' ')), '')
        AND lower(trim(v.last_name, ' ')) = nullif(lower(trim(n.last_name, ' ')), '')
        AND lower(trim(v.address, ' ')) = nullif(lower(trim(n.address, ' ')), '')
)
SELECT *, count(*) OVER (PARTITION BY old_customer_id) = 1
          AND count(*) OVER (PARTITION BY new_customer_id) = 1 AS unambiguous
FROM pairs
