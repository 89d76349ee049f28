-- The feed rows that do not fit the row before or after them.
WITH images AS (
    SELECT DISTINCT change_id, customer_id, change_type, commit_version,
           (first_name, last_name, email, phone_number, address, source_time) AS image
    FROM customer_feed
    WHERE customer_id IS NOT NULL
        AND change_type IN ('insert', 'update_preimage', 'update_postimage', 'delete')
),
lined_up AS (
    SELECT *, lag(image) OVER feed AS earlier_image,
           lag(change_type) OVER feed AS earlier_type,
           lag(commit_version) OVER feed AS earlier_version,
           lead(change_type) OVER feed AS later_type,
           lead(commit_version) OVER feed AS later_version
    FROM images
    WINDOW feed AS (PARTITION BY customer_id ORDER BY commit_version, change_id)
)
SELECT change_id, customer_id, 'missing_postimage' AS problem FROM lined_up
WHERE change_type = 'update_preimage'
    AND (later_type = 'update_postimage' AND later_version = commit_version) IS NOT TRUE
UNION ALL
SELECT change_id, customer_id, 'missing_preimage' FROM lined_up
WHERE change_type = 'update_postimage'
    AND (earlier_type = 'update_preimage' AND earlier_version = commit_version) IS NOT TRUE
UNION ALL
SELECT change_id, customer_id, 'insert_of_live_key' FROM lined_up
WHERE change_type = 'insert' AND earlier_type IN ('insert', 'update_postimage')
UNION ALL
SELECT change_id, customer_id, 'change_after_delete' FROM lined_up
WHERE change_type <> 'insert' AND earlier_type = 'delete'
UNION ALL
SELECT change_id, customer_id, 'image_mismatch' FROM lined_up
WHERE change_type IN ('update_preimage', 'delete')
    AND earlier_type IN ('insert', 'update_postimage') AND image IS DISTINCT FROM earlier_image
