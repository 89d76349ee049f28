-- The flat columns of the classification stage after a sync that passes over bad keys.
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM claim_classes)
    WHERE claim_id IS NOT NULL AND class_seq IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY claim_id, class_seq) = 1
),
changed AS (
    SELECT s.*, t.row_inserted_time
    FROM source s LEFT JOIN claim_classes_stage t USING (claim_id, class_seq)
    WHERE t.claim_id IS NULL OR (s.class_code, s.weight, s.flags, s.review)
        IS DISTINCT FROM (t.class_code, t.weight, t.flags, t.review)
)
SELECT * EXCLUDE (flags, review)
FROM claim_classes_stage
SEMI JOIN claim_classes USING (claim_id, class_seq)
ANTI JOIN changed USING (claim_id, class_seq)
UNION ALL
SELECT claim_id, class_seq, class_code, weight, 0,
       coalesce(row_inserted_time, TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01'
FROM changed
