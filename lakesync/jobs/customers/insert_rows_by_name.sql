-- The customers, and a placeholder for each id that only claims know.
SELECT * FROM customers
UNION ALL BY NAME
SELECT min(modified_time) AS source_time, customer_id
FROM claims ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
