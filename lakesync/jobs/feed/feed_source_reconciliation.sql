-- The ids in which the target plus the feed of 31 May differs from the source.
WITH changes AS (
    SELECT DISTINCT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
        AND commit_time::DATE = DATE '2024-05-31'
),
lasts AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_version DESC, change_id DESC
    ) = 1
),
replica AS (
    SELECT customer_id, first_name, last_name, email, phone_number, address, source_time
    FROM lasts
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT customer_id, first_name, last_name, email, phone_number, address, source_time
    FROM customers_target ANTI JOIN lasts USING (customer_id)
    WHERE NOT is_deleted
),
source AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS variants
    FROM (SELECT DISTINCT * FROM customers)
    WHERE customer_id IS NOT NULL
)
SELECT DISTINCT customer_id,
       CASE WHEN variants > 1 THEN 'ambiguous_source'
            WHEN r.customer_id IS NULL THEN 'missing_in_replica'
            WHEN s.customer_id IS NULL THEN 'extra_in_replica'
            WHEN (s.first_name, s.last_name, s.email, s.phone_number, s.address, s.source_time)
                IS DISTINCT FROM
                 (r.first_name, r.last_name, r.email, r.phone_number, r.address, r.source_time)
                THEN 'different' END AS problem
FROM source s FULL JOIN replica r USING (customer_id)
WHERE problem IS NOT NULL
