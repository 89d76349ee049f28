-- The differing fields of each classification that source and stage both hold.
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM claim_classes)
    WHERE claim_id IS NOT NULL AND class_seq IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY claim_id, class_seq) = 1
),
pairs AS (
    SELECT s, t FROM source s JOIN claim_classes_stage t USING (claim_id, class_seq)
),
fields AS (
    SELECT s, 'class_code' AS field_path, t.class_code IS NULL AS was_null,
           s.class_code IS NULL AS is_null, false AS same_elements
    FROM pairs
    WHERE s.class_code IS DISTINCT FROM t.class_code
    UNION ALL
    SELECT s, 'weight', t.weight IS NULL,
           s.weight IS NULL, false
    FROM pairs
    WHERE s.weight IS DISTINCT FROM t.weight
    UNION ALL
    SELECT s, 'flags', t.flags IS NULL,
           s.flags IS NULL, list_sort(s.flags) IS NOT DISTINCT FROM list_sort(t.flags)
    FROM pairs
    WHERE s.flags IS DISTINCT FROM t.flags
    UNION ALL
    SELECT s, 'review', t.review IS NULL,
           s.review IS NULL, false
    FROM pairs
    WHERE s.review IS DISTINCT FROM t.review AND (s.review IS NULL OR t.review IS NULL)
    UNION ALL
    SELECT s, 'review.team', t.review.team IS NULL,
           s.review.team IS NULL, false
    FROM pairs
    WHERE s.review.team IS DISTINCT FROM t.review.team
        AND s.review IS NOT NULL AND t.review IS NOT NULL
    UNION ALL
    SELECT s, 'review.grade', t.review.grade IS NULL,
           s.review.grade IS NULL, false
    FROM pairs
    WHERE s.review.grade IS DISTINCT FROM t.review.grade
        AND s.review IS NOT NULL AND t.review IS NOT NULL
)
SELECT s.claim_id, s.class_seq, field_path,
       CASE WHEN was_null THEN 'filled' WHEN is_null THEN 'cleared'
            WHEN same_elements THEN 'reordered' ELSE 'replaced' END AS change_kind
FROM fields
