-- The stage after a sync: one row per exported claim. Buckets change the cost, not the rows.
WITH source AS (
    SELECT DISTINCT claim_id, claim_status, customer_id, parent_claim_id, claimant_name,
           loss_date, paid_amount, modified_time, notes
    FROM claims
),
changed AS (
    SELECT * FROM source
    EXCEPT
    SELECT * EXCLUDE (review_queue, is_deleted, row_inserted_time, row_updated_time) FROM claims_stage
)
SELECT * FROM claims_stage SEMI JOIN source USING (claim_id) ANTI JOIN changed USING (claim_id)
UNION ALL
SELECT s.*, t.review_queue, 0, coalesce(t.row_inserted_time, TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01'
FROM changed s LEFT JOIN claims_stage t USING (claim_id)
