-- The details that differ between the two images of an update.
WITH images AS (
    SELECT DISTINCT *, [first_name, last_name, email, phone_number, address] AS details
    FROM customer_feed
),
cells AS (
    SELECT pre.change_id AS pre_change_id, post.change_id AS post_change_id,
           customer_id, post.commit_time,
           unnest(['first_name', 'last_name', 'email', 'phone_number', 'address']) AS column_name,
           unnest(pre.details) AS old_value, unnest(post.details) AS new_value
    FROM images pre JOIN images post USING (customer_id, commit_version)
    WHERE pre.change_type = 'update_preimage' AND post.change_type = 'update_postimage'
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
