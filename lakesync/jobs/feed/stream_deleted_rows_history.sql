-- The feed's distinct deletes.
SELECT DISTINCT change_id, customer_id, first_name, last_name, email, phone_number, address,
       source_time, commit_version, commit_time AS deleted_time
FROM customer_feed
WHERE change_type = 'delete'
