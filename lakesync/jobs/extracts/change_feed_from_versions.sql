-- The differences between each extract and the one before it.
WITH calendar AS (
    SELECT snapshot_time,
           row_number() OVER (ORDER BY snapshot_time) - 1 AS version,
           lead(snapshot_time) OVER (ORDER BY snapshot_time) AS next_time
    FROM (SELECT DISTINCT snapshot_time FROM customer_snapshots)
),
versions AS (
    SELECT *, (first_name, last_name, email, phone_number, address, source_time) AS image
    FROM customer_snapshots JOIN calendar USING (snapshot_time)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY version, customer_id
        ORDER BY source_time DESC NULLS LAST,
                 first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST,
                 email DESC NULLS LAST,
                 phone_number DESC NULLS LAST,
                 address DESC NULLS LAST
    ) = 1
),
steps AS (
    SELECT v.*,
           earlier.version IS NULL AS arrives,
           later.version IS NULL AS leaves,
           v.image IS DISTINCT FROM earlier.image AS differs_from_earlier,
           v.image IS DISTINCT FROM later.image AS differs_from_later
    FROM versions v
    LEFT JOIN versions earlier
        ON earlier.customer_id = v.customer_id AND earlier.version = v.version - 1
    LEFT JOIN versions later
        ON later.customer_id = v.customer_id AND later.version = v.version + 1
),
changes AS (
    SELECT version AS commit_version, snapshot_time AS commit_time,
           if(arrives, 'insert', 'update_postimage') AS change_type, *
    FROM steps
    WHERE differs_from_earlier
    UNION ALL
    SELECT version + 1, next_time, if(leaves, 'delete', 'update_preimage'), *
    FROM steps
    WHERE differs_from_later AND next_time IS NOT NULL
)
SELECT commit_version, commit_time, change_type,
       customer_id, first_name, last_name, email, phone_number, address, source_time
FROM changes
