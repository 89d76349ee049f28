-- Changes per hour beside the sum of the effects of hour and weekday.
WITH changes AS (
    SELECT DISTINCT change_id, date_trunc('hour', commit_time) AS hour_start
    FROM customer_feed
    WHERE change_type IN ('insert', 'update_postimage', 'delete')
),
hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT hour_start::DATE AS day FROM changes)
),
counts AS (
    SELECT hour_start, count(change_id) AS change_count
    FROM hours LEFT JOIN changes USING (hour_start)
    GROUP BY hour_start
),
fitted AS (
    SELECT *, avg(change_count) OVER (PARTITION BY hour(hour_start))
              + avg(change_count) OVER (PARTITION BY dayofweek(hour_start))
              - avg(change_count) OVER () AS expected_count
    FROM counts
)
SELECT *, change_count - expected_count
          > 4 * sqrt(avg((change_count - expected_count) ** 2) OVER ()) + 1 AS is_anomaly
FROM fitted
