-- Each id's last change, or its live target row if it has none.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
),
lasts AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_version DESC, change_id DESC
    ) = 1
)
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time,
       change_id AS last_change_id
FROM lasts
WHERE change_type <> 'delete'
UNION ALL
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time, NULL
FROM customers_target ANTI JOIN lasts USING (customer_id)
WHERE NOT is_deleted
