-- The extracts in time order, each set against the last accepted one.
WITH RECURSIVE extracts AS (
    SELECT snapshot_time, row_number() OVER (ORDER BY snapshot_time) AS place,
           list_distinct(list(customer_id)) AS ids
    FROM customer_snapshots
    GROUP BY snapshot_time
),
decisions AS (
    SELECT 0::BIGINT AS place, NULL::TIMESTAMP AS snapshot_time, 0::BIGINT AS target_keys,
           0::BIGINT AS would_insert, 0::BIGINT AS would_delete, []::BIGINT[] AS kept
    UNION ALL
    SELECT place, snapshot_time, len(kept), len(ids) - common, len(kept) - common,
           CASE WHEN 5 * (len(kept) - common) <= len(kept) THEN ids ELSE kept END
    FROM (
        SELECT e.*, d.kept, len(e.ids) + len(d.kept) - list_unique(e.ids || d.kept)::BIGINT AS common
        FROM decisions d JOIN extracts e ON e.place = d.place + 1
    )
)
SELECT snapshot_time, target_keys, would_insert, would_delete,
       5 * would_delete <= target_keys AS accepted
FROM decisions
WHERE place > 0
