-- The stage rows that one sync adds, replaces and removes. The sync makes version 1 of the stage.
WITH changed AS (
    SELECT claim_id, claim_status, customer_id, parent_claim_id, claimant_name,
           loss_date, paid_amount, modified_time, notes
    FROM claims
    EXCEPT
    SELECT * EXCLUDE (review_queue, is_deleted, row_inserted_time, row_updated_time) FROM claims_stage
),
feed AS (
    SELECT 'delete' AS change_type, * FROM claims_stage ANTI JOIN claims USING (claim_id)
    UNION ALL
    SELECT 'update_preimage', * FROM claims_stage SEMI JOIN changed USING (claim_id)
    UNION ALL
    SELECT if(t.claim_id IS NULL, 'insert', 'update_postimage'), s.*, t.review_queue, 0,
           coalesce(t.row_inserted_time, TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01'
    FROM changed s LEFT JOIN claims_stage t USING (claim_id)
)
SELECT 1::BIGINT AS commit_version, * FROM feed
