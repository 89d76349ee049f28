-- The stage after a merge that drops denied claims, takes later edits and flags vanished claims.
WITH source AS (
    SELECT DISTINCT * EXCLUDE (intake_channel) FROM claims
),
decided AS (
    SELECT s.*, t.review_queue, t.row_inserted_time,
           CASE WHEN t.claim_id IS NULL THEN if(s.claim_status <> 'denied', 'write', NULL)
                WHEN s.claim_status = 'denied' THEN 'delete'
                WHEN s.modified_time > t.modified_time THEN 'write' END AS decision
    FROM source s LEFT JOIN claims_stage t USING (claim_id)
)
SELECT * FROM claims_stage
WHERE claim_id IN (SELECT claim_id FROM decided WHERE decision IS NULL)
UNION ALL BY NAME
SELECT * EXCLUDE (decision)
       REPLACE (coalesce(row_inserted_time, TIMESTAMP '2024-06-01') AS row_inserted_time),
       0 AS is_deleted, TIMESTAMP '2024-06-01' AS row_updated_time
FROM decided
WHERE decision = 'write'
UNION ALL BY NAME
SELECT * REPLACE (
    if(is_deleted = 0, 1, is_deleted) AS is_deleted,
    if(is_deleted = 0, TIMESTAMP '2024-06-01', row_updated_time) AS row_updated_time
)
FROM claims_stage ANTI JOIN claims USING (claim_id)
