-- Each id's last change of the week, judged together with its first.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
        AND commit_time >= TIMESTAMP '2024-05-25' AND commit_time < TIMESTAMP '2024-06-01'
),
ends AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS change_count,
           first_value(change_type) OVER (
               PARTITION BY customer_id ORDER BY commit_version, change_id
           ) AS first_type
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_version DESC, change_id DESC
    ) = 1
)
SELECT customer_id, first_name, last_name, email, phone_number, address, source_time,
       CASE WHEN first_type = 'insert' THEN 'insert'
            WHEN change_type = 'delete' THEN 'delete' ELSE 'update' END AS net_change,
       change_id AS last_change_id, change_count
FROM ends
WHERE NOT (first_type = 'insert' AND change_type = 'delete')
