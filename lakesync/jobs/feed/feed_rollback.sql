-- Each id's first old image since the bad update, or its current row if there is none.
WITH firsts AS (
    SELECT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_preimage', 'delete')
        AND commit_time >= TIMESTAMP '2024-05-18 14:00:00'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY commit_version, change_id) = 1
)
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time
FROM firsts
WHERE change_type <> 'insert'
UNION ALL
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time
FROM customers_target ANTI JOIN firsts USING (customer_id)
WHERE NOT is_deleted
