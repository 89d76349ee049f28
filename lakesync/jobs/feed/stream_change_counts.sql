-- Deliveries, changes and late changes per hour and change type.
SELECT date_trunc('hour', commit_time) AS hour_start, change_type,
       count(*) AS delivered_rows,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (arrived_time > commit_time + INTERVAL 1 HOUR)
           AS late_changes
FROM customer_feed
GROUP BY ALL
