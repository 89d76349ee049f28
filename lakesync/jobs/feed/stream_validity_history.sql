-- The changes that alter a customer's details, each until the next such change or delete.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
),
turning_points AS (
    SELECT * FROM changes
    WINDOW feed AS (PARTITION BY customer_id ORDER BY commit_version, change_id)
    QUALIFY change_type = 'delete'
        OR coalesce(lag(change_type) OVER feed, 'delete') = 'delete'
        OR lag((first_name, last_name, email, phone_number, address)) OVER feed
            IS DISTINCT FROM (first_name, last_name, email, phone_number, address)
),
periods AS (
    SELECT *, lead(commit_time) OVER (
               PARTITION BY customer_id ORDER BY commit_version, change_id
           ) AS valid_to
    FROM turning_points
)
SELECT change_id, customer_id, first_name, last_name, email, phone_number, address,
       commit_time AS valid_from, valid_to
FROM periods
WHERE change_type <> 'delete'
