-- Each customer's totals computed afresh from the claims, and their distance from the stage's.
WITH entries AS (
    SELECT DISTINCT claim_id, customer_id, paid_amount, true AS is_new FROM claims
    UNION ALL
    SELECT claim_id, customer_id, paid_amount, false FROM claims_stage
)
SELECT customer_id,
       count(*) FILTER (is_new) AS claim_count,
       coalesce(sum(paid_amount) FILTER (is_new), 0) AS paid_total,
       claim_count - count(*) FILTER (NOT is_new) AS count_change,
       paid_total - coalesce(sum(paid_amount) FILTER (NOT is_new), 0) AS paid_change
FROM entries
WHERE customer_id IS NOT NULL
GROUP BY customer_id
