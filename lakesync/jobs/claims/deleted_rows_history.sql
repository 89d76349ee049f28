-- The earlier deleted rows, and the stage rows whose claim has vanished.
SELECT * FROM claims_stage_deleted_rows
UNION ALL BY NAME
SELECT * EXCLUDE (review_queue)
       REPLACE (1 AS is_deleted, TIMESTAMP '2024-06-01' AS row_updated_time)
FROM claims_stage ANTI JOIN claims USING (claim_id)
