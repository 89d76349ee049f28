-- Each stage claim's paid amount, and the source's if it still has the claim.
SELECT t.claim_id, t.paid_amount AS original_paid,
       s.claim_id IS NOT NULL AS in_clone, s.paid_amount AS clone_paid
FROM claims_stage t LEFT JOIN (SELECT DISTINCT * FROM claims) s ON s.claim_id = t.claim_id
