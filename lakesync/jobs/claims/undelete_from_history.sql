-- The stage, and the last record of each absent claim deleted since 15 May.
WITH last_deletions AS (
    SELECT * FROM claims_stage_deleted_rows ANTI JOIN claims_stage USING (claim_id)
    WHERE row_updated_time >= TIMESTAMP '2024-05-15'
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY row_updated_time DESC NULLS LAST,
                 row_inserted_time DESC NULLS LAST,
                 customer_id DESC NULLS LAST,
                 parent_claim_id DESC NULLS LAST,
                 claimant_name DESC NULLS LAST,
                 claim_status DESC NULLS LAST,
                 loss_date DESC NULLS LAST,
                 paid_amount DESC NULLS LAST,
                 notes DESC NULLS LAST,
                 modified_time DESC NULLS LAST
    ) = 1
)
SELECT * FROM claims_stage
UNION ALL BY NAME
SELECT * REPLACE (0 AS is_deleted, TIMESTAMP '2024-06-01' AS row_updated_time) FROM last_deletions
