-- What the sync of each stage does to its keys.
WITH claim_keys AS (
    SELECT CASE WHEN t.claim_id IS NULL THEN 'inserted'
                WHEN s.claim_id IS NULL THEN 'deleted'
                WHEN s.customer_id IS DISTINCT FROM t.customer_id
                    OR s.parent_claim_id IS DISTINCT FROM t.parent_claim_id
                    OR s.claimant_name IS DISTINCT FROM t.claimant_name
                    OR s.claim_status IS DISTINCT FROM t.claim_status
                    OR s.loss_date IS DISTINCT FROM t.loss_date
                    OR s.paid_amount IS DISTINCT FROM t.paid_amount
                    OR s.notes IS DISTINCT FROM t.notes
                    OR s.modified_time IS DISTINCT FROM t.modified_time THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM (SELECT DISTINCT * FROM claims) s FULL JOIN claims_stage t ON s.claim_id = t.claim_id
),
classes AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id, class_seq) AS variants
    FROM (SELECT DISTINCT * FROM claim_classes)
    WHERE claim_id IS NOT NULL AND class_seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id, class_seq) = 1
),
class_keys AS (
    SELECT CASE WHEN s.variants > 1 THEN 'conflicting'
                WHEN t.claim_id IS NULL THEN 'inserted'
                WHEN s.claim_id IS NULL THEN 'deleted'
                WHEN (s.class_code, s.weight, s.flags, s.review)
                    IS DISTINCT FROM (t.class_code, t.weight, t.flags, t.review) THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM classes s
    FULL JOIN claim_classes_stage t ON s.claim_id = t.claim_id AND s.class_seq = t.class_seq
    UNION ALL
    SELECT 'null_key' FROM claim_classes WHERE claim_id IS NULL OR class_seq IS NULL
),
outcomes AS (
    SELECT 'claims_stage' AS target_table, outcome FROM claim_keys
    UNION ALL
    SELECT 'claim_classes_stage', outcome FROM class_keys
),
stages AS (
    SELECT 'claims_stage' AS target_table, count(*) AS rows_before FROM claims_stage
    UNION ALL
    SELECT 'claim_classes_stage', count(*) FROM claim_classes_stage
)
SELECT target_table,
       count(*) FILTER (outcome = 'null_key') AS null_key_rows,
       count(*) FILTER (outcome = 'conflicting') AS conflicting,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       rows_before + inserted - deleted AS rows_after
FROM stages LEFT JOIN outcomes USING (target_table)
GROUP BY target_table, rows_before
