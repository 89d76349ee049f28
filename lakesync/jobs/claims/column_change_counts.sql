-- Per column, the matched claims in which it is filled, cleared or replaced.
WITH pairs AS (
    SELECT claim_id,
           [s.customer_id::VARCHAR, s.parent_claim_id::VARCHAR,
            s.claimant_name::VARCHAR, s.claim_status::VARCHAR,
            s.loss_date::VARCHAR, s.paid_amount::VARCHAR,
            s.notes::VARCHAR, s.modified_time::VARCHAR] AS new_values,
           [t.customer_id::VARCHAR, t.parent_claim_id::VARCHAR,
            t.claimant_name::VARCHAR, t.claim_status::VARCHAR,
            t.loss_date::VARCHAR, t.paid_amount::VARCHAR,
            t.notes::VARCHAR, t.modified_time::VARCHAR] AS old_values
    FROM (SELECT DISTINCT * FROM claims) s JOIN claims_stage t USING (claim_id)
),
cells AS (
    SELECT claim_id, unnest(range(8)) AS place,
           unnest(new_values) AS new_value, unnest(old_values) AS old_value
    FROM pairs
),
changes AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS changed_cells
    FROM cells
    WHERE new_value IS DISTINCT FROM old_value
),
names AS (
    SELECT unnest(range(8)) AS place,
           unnest(['customer_id', 'parent_claim_id', 'claimant_name', 'claim_status',
                   'loss_date', 'paid_amount', 'notes', 'modified_time']) AS column_name
)
SELECT column_name,
       (SELECT count(*) FROM pairs) AS matched_keys,
       count(claim_id) FILTER (old_value IS NULL) AS filled,
       count(claim_id) FILTER (new_value IS NULL) AS cleared,
       count(claim_id) FILTER (new_value <> old_value) AS replaced,
       count(claim_id) FILTER (changed_cells = 1) AS only_change
FROM names LEFT JOIN changes USING (place)
GROUP BY column_name
