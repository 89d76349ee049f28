-- Each start of a run of equal details, with the nearest end of one.
WITH calendar AS (
    SELECT snapshot_time,
           row_number() OVER (ORDER BY snapshot_time) - 1 AS version,
           lead(snapshot_time) OVER (ORDER BY snapshot_time) AS next_time
    FROM (SELECT DISTINCT snapshot_time FROM customer_snapshots)
),
versions AS (
    SELECT *, (first_name, last_name, email, phone_number, address) AS image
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
)
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.phone_number, s.address,
       s.snapshot_time AS valid_from, e.next_time AS valid_to,
       CASE WHEN e.next_time IS NOT NULL THEN if(e.leaves, 'deleted', 'changed') END AS end_reason
FROM steps s JOIN steps e ON e.customer_id = s.customer_id AND e.version >= s.version
WHERE s.differs_from_earlier AND e.differs_from_later
QUALIFY row_number() OVER (PARTITION BY s.customer_id, s.version ORDER BY e.version) = 1
