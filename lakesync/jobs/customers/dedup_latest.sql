-- Each id's newest row and its number of rows.
SELECT *, count(*) OVER (PARTITION BY customer_id) AS source_rows
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY source_time DESC NULLS LAST,
             first_name DESC NULLS LAST,
             last_name DESC NULLS LAST,
             email DESC NULLS LAST,
             phone_number DESC NULLS LAST,
             address DESC NULLS LAST
) = 1
