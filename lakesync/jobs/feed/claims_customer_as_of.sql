-- Each claim with its customer's last change up to the claim's edit.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
),
instants AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, commit_time ORDER BY change_id DESC) = 1
)
SELECT c.*, change_id,
       CASE WHEN change_id IS NULL THEN 'unknown'
            WHEN change_type = 'delete' THEN 'deleted' ELSE 'live' END AS customer_state,
       if(change_type <> 'delete', email, NULL) AS email,
       if(change_type <> 'delete', phone_number, NULL) AS phone_number,
       if(change_type <> 'delete', address, NULL) AS address
FROM (SELECT DISTINCT claim_id, customer_id, modified_time FROM claims) c
ASOF LEFT JOIN instants i ON i.customer_id = c.customer_id AND i.commit_time <= c.modified_time
