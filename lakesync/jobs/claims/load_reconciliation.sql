-- Counts, sums and missing claims of source and stage, per month and in total.
WITH entries AS (
    SELECT DISTINCT claim_id, loss_date, paid_amount, true AS is_source,
           claim_id NOT IN (SELECT claim_id FROM claims_stage) AS missing
    FROM claims
    UNION ALL
    SELECT claim_id, loss_date, paid_amount, false, claim_id NOT IN (SELECT claim_id FROM claims)
    FROM claims_stage
)
SELECT coalesce(period, 'total') AS loss_month,
       count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS stage_rows,
       coalesce(sum(paid_amount) FILTER (is_source), 0) AS source_paid,
       coalesce(sum(paid_amount) FILTER (NOT is_source), 0) AS stage_paid,
       count(*) FILTER (is_source AND missing) AS missing_in_stage,
       count(*) FILTER (NOT is_source AND missing) AS missing_in_source,
       source_rows = stage_rows AND source_paid = stage_paid
           AND missing_in_stage + missing_in_source = 0 AS balanced
FROM (SELECT *, coalesce(strftime(loss_date, '%Y-%m'), 'unknown') AS period FROM entries)
GROUP BY ROLLUP (period)
