-- The second extract, and the newest one taken by noon on 27 May.
WITH versions AS (
    SELECT (dense_rank() OVER (ORDER BY snapshot_time) - 1)::INT AS table_version, *
    FROM customer_snapshots
)
SELECT 'by_version' AS request, * EXCLUDE (snapshot_time) FROM versions WHERE table_version = 1
UNION ALL
SELECT 'by_time', * EXCLUDE (snapshot_time) FROM versions
WHERE snapshot_time = (
    SELECT max(snapshot_time) FROM versions WHERE snapshot_time <= TIMESTAMP '2024-05-27 12:00:00'
)
