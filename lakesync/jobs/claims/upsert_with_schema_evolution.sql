-- The stage with the column intake_channel, after an upsert of all claims.
WITH widened AS (
    SELECT *, NULL::VARCHAR AS intake_channel FROM claims_stage
),
source AS (
    SELECT DISTINCT * FROM claims
),
changed AS (
    SELECT s.*, t.review_queue, t.row_inserted_time
    FROM source s LEFT JOIN widened t USING (claim_id)
    WHERE t.claim_id IS NULL OR s.customer_id IS DISTINCT FROM t.customer_id
        OR s.parent_claim_id IS DISTINCT FROM t.parent_claim_id
        OR s.claimant_name IS DISTINCT FROM t.claimant_name
        OR s.claim_status IS DISTINCT FROM t.claim_status
        OR s.loss_date IS DISTINCT FROM t.loss_date
        OR s.paid_amount IS DISTINCT FROM t.paid_amount
        OR s.notes IS DISTINCT FROM t.notes
        OR s.modified_time IS DISTINCT FROM t.modified_time
        OR s.intake_channel IS NOT NULL
),
upserted AS (
    SELECT * FROM widened ANTI JOIN changed USING (claim_id)
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(row_inserted_time, TIMESTAMP '2024-06-01') AS row_inserted_time),
           0 AS is_deleted, TIMESTAMP '2024-06-01' AS row_updated_time
    FROM changed
)
SELECT * FROM upserted
