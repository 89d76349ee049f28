-- The greatest row of each id and name.
SELECT * FROM customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id, first_name, last_name
    ORDER BY email DESC NULLS LAST,
             phone_number DESC NULLS LAST,
             address DESC NULLS LAST,
             source_time DESC NULLS LAST
) = 1
