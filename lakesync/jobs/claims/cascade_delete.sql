-- The vanished claims and all follow-ups below them, level by level.
WITH RECURSIVE removed AS (
    SELECT claim_id, claim_id AS root_claim_id, 0 AS depth
    FROM claims_stage ANTI JOIN claims USING (claim_id)
    UNION ALL
    SELECT child.claim_id, parent.root_claim_id, parent.depth + 1
    FROM claims_stage child JOIN removed parent ON child.parent_claim_id = parent.claim_id
    WHERE child.claim_id IN (SELECT claim_id FROM claims)
)
SELECT *, (SELECT count(*) FROM claim_classes_stage c WHERE c.claim_id = r.claim_id) AS class_rows
FROM removed r
