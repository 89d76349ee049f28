-- The differing claims whose edit time does not lie after the stage's newest.
WITH mark AS (
    SELECT max(modified_time) AS time FROM claims_stage
),
picked_up AS (
    SELECT claim_id FROM claims
    WHERE (SELECT time FROM mark) IS NULL OR modified_time > (SELECT time FROM mark)
)
SELECT claim_id,
       CASE WHEN s.claim_id IS NULL THEN 'deleted'
            WHEN s.modified_time IS NULL THEN 'no_time'
            WHEN t.claim_id IS NULL THEN 'late_insert'
            WHEN t.modified_time IS NULL OR t.modified_time < s.modified_time THEN 'late_update'
            ELSE 'silent_update' END AS reason,
       s.modified_time AS source_modified_time,
       t.modified_time AS stage_modified_time
FROM (SELECT DISTINCT * FROM claims) s FULL JOIN claims_stage t USING (claim_id)
WHERE claim_id NOT IN (SELECT claim_id FROM picked_up)
    AND (s.claim_id IS DISTINCT FROM t.claim_id
        OR s.customer_id IS DISTINCT FROM t.customer_id
        OR s.parent_claim_id IS DISTINCT FROM t.parent_claim_id
        OR s.claimant_name IS DISTINCT FROM t.claimant_name
        OR s.claim_status IS DISTINCT FROM t.claim_status
        OR s.loss_date IS DISTINCT FROM t.loss_date
        OR s.paid_amount IS DISTINCT FROM t.paid_amount
        OR s.notes IS DISTINCT FROM t.notes
        OR s.modified_time IS DISTINCT FROM t.modified_time)
