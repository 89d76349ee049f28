-- The distinct source rows that the target lacks.
SELECT * FROM customers
EXCEPT
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time
FROM customers_target
