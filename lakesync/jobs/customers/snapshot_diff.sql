-- What a sync would do to each id, and the columns that differ.
WITH source AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS variants
    FROM (SELECT DISTINCT * FROM customers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
),
compared AS (
    SELECT customer_id,
           concat_ws(',',
                     if(s.first_name IS DISTINCT FROM t.first_name, 'first_name', NULL),
                     if(s.last_name IS DISTINCT FROM t.last_name, 'last_name', NULL),
                     if(s.email IS DISTINCT FROM t.email, 'email', NULL),
                     if(s.phone_number IS DISTINCT FROM t.phone_number, 'phone_number', NULL),
                     if(s.address IS DISTINCT FROM t.address, 'address', NULL),
                     if(s.source_time IS DISTINCT FROM t.source_time, 'source_time', NULL)
           ) AS differing,
           CASE WHEN variants > 1 THEN 'conflict'
                WHEN t.customer_id IS NULL THEN 'insert'
                WHEN s.customer_id IS NULL THEN if(is_deleted, 'already_deleted', 'delete')
                WHEN is_deleted THEN 'revive'
                WHEN differing <> '' THEN 'update'
                ELSE 'unchanged' END AS sync_action
    FROM source s FULL JOIN customers_target t USING (customer_id)
)
SELECT customer_id, sync_action,
       if(sync_action IN ('revive', 'update', 'unchanged'), differing, NULL) AS changed_columns
FROM compared
