-- The target with each id's last change that its row did not yet reflect.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
),
lasts AS (
    SELECT c.*, t.inserted_time, count(*) OVER (PARTITION BY customer_id) AS change_count,
           first_value(commit_time) OVER (
               PARTITION BY customer_id ORDER BY commit_version, change_id
           ) AS first_time
    FROM changes c LEFT JOIN customers_target t USING (customer_id)
    WHERE t.customer_id IS NULL OR c.commit_time > t.updated_time
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_version DESC, change_id DESC
    ) = 1
)
SELECT * FROM customers_target ANTI JOIN lasts USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time,
       coalesce(inserted_time, first_time), commit_time,
       CASE WHEN change_type = 'delete' THEN 'deleted'
            WHEN inserted_time IS NULL AND change_count = 1 THEN 'inserted' ELSE 'updated' END,
       change_type = 'delete'
FROM lasts
