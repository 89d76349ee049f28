-- Each month's rows before and after the sync, and whether a change touches it.
WITH pairs AS (
    SELECT s.claim_id IS NOT NULL AS is_after, t.claim_id IS NOT NULL AS is_before,
           s.loss_date AS new_date, t.loss_date AS old_date,
           s.claim_id IS DISTINCT FROM t.claim_id
               OR s.customer_id IS DISTINCT FROM t.customer_id
               OR s.parent_claim_id IS DISTINCT FROM t.parent_claim_id
               OR s.claimant_name IS DISTINCT FROM t.claimant_name
               OR s.claim_status IS DISTINCT FROM t.claim_status
               OR s.loss_date IS DISTINCT FROM t.loss_date
               OR s.paid_amount IS DISTINCT FROM t.paid_amount
               OR s.notes IS DISTINCT FROM t.notes
               OR s.modified_time IS DISTINCT FROM t.modified_time AS differs
    FROM (SELECT DISTINCT * FROM claims) s FULL JOIN claims_stage t ON s.claim_id = t.claim_id
),
entries AS (
    SELECT old_date AS day, false AS is_after, differs FROM pairs WHERE is_before
    UNION ALL
    SELECT new_date, true, differs FROM pairs WHERE is_after
)
SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS loss_month,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       bool_or(differs) AS rewritten
FROM entries
GROUP BY loss_month
