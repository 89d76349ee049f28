-- Per source, the counts of null, repeated and conflicting keys.
WITH keys AS (
    SELECT 'customers' AS table_name, customer_id IS NOT NULL AS filled,
           count(*) AS row_count, count(DISTINCT t) AS variants
    FROM customers t
    GROUP BY customer_id
    UNION ALL
    SELECT 'claims', claim_id IS NOT NULL,
           count(*), count(DISTINCT t)
    FROM claims t
    GROUP BY claim_id
    UNION ALL
    SELECT 'claim_classes', claim_id IS NOT NULL AND class_seq IS NOT NULL,
           count(*), count(DISTINCT t)
    FROM claim_classes t
    GROUP BY claim_id, class_seq
    UNION ALL
    SELECT 'customer_snapshots', snapshot_time IS NOT NULL AND customer_id IS NOT NULL,
           count(*), count(DISTINCT t)
    FROM customer_snapshots t
    GROUP BY snapshot_time, customer_id
),
sources AS (
    SELECT unnest(['customers', 'claims', 'claim_classes', 'customer_snapshots']) AS table_name
)
SELECT table_name,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       coalesce(sum(row_count) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (filled) AS distinct_keys,
       count(*) FILTER (filled AND row_count > 1) AS repeated_keys,
       count(*) FILTER (filled AND variants > 1) AS conflicting_keys,
       coalesce(max(row_count) FILTER (filled), 0) AS max_rows_per_key,
       null_key_rows = 0 AND conflicting_keys = 0 AS mergeable
FROM sources LEFT JOIN keys USING (table_name)
GROUP BY table_name
