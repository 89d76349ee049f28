-- The verdict on each distinct classification.
SELECT claim_id, class_seq, class_code, class_group,
       CASE WHEN claim_id IS NULL OR class_seq IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY claim_id, class_seq) > 1 THEN 'conflicting_key'
            WHEN claim_id NOT IN (SELECT claim_id FROM claims) THEN 'unknown_claim'
            WHEN is_active IS NULL THEN 'unknown_code'
            WHEN NOT is_active THEN 'retired_code'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM claim_classes) LEFT JOIN class_codes USING (class_code)
