-- The stage and its last deletions as one soft-delete table, after a sync with claims.
WITH converted AS (
    SELECT * REPLACE (false AS is_deleted), if(row_inserted_time = row_updated_time, 'inserted', 'updated') AS operation
    FROM claims_stage
    UNION ALL BY NAME
    SELECT * REPLACE (true AS is_deleted), 'deleted' AS operation
    FROM claims_stage_deleted_rows ANTI JOIN claims_stage USING (claim_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id
        ORDER BY row_updated_time DESC, row_inserted_time DESC, customer_id DESC, parent_claim_id DESC,
            claimant_name DESC, claim_status DESC, loss_date DESC, paid_amount DESC, notes DESC, modified_time DESC
    )
),
changed AS (
    SELECT * EXCLUDE (intake_channel) FROM claims
    EXCEPT
    SELECT claim_id, customer_id, parent_claim_id, claimant_name, claim_status, loss_date, paid_amount, notes,
        modified_time
    FROM converted WHERE NOT is_deleted
),
touched AS (
    SELECT changed.*, review_queue, coalesce(row_inserted_time, TIMESTAMP '2024-06-01') AS row_inserted_time,
        if(converted.claim_id IS NULL, 'inserted', 'updated') AS operation, false AS is_deleted
    FROM changed LEFT JOIN converted USING (claim_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_updated_time) REPLACE ('deleted' AS operation, true AS is_deleted)
    FROM converted ANTI JOIN claims USING (claim_id) WHERE NOT converted.is_deleted
)
SELECT claim_id, claim_status, customer_id, parent_claim_id, claimant_name, loss_date, paid_amount, modified_time, notes,
    review_queue, row_inserted_time AS inserted_time, row_updated_time AS updated_time, operation, is_deleted
FROM (
    SELECT * FROM converted ANTI JOIN touched USING (claim_id)
    UNION ALL BY NAME SELECT *, TIMESTAMP '2024-06-01' AS row_updated_time FROM touched
)
