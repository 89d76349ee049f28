-- The stays in the stage that start and end on each day, and their running balance.
WITH stays AS (
    SELECT row_inserted_time AS started, NULL::TIMESTAMP AS ended FROM claims_stage
    UNION ALL
    SELECT row_inserted_time, min(row_updated_time)
    FROM claims_stage_deleted_rows ANTI JOIN claims_stage USING (claim_id, row_inserted_time)
    GROUP BY claim_id, row_inserted_time
),
moves AS (
    SELECT started::DATE AS load_date, 1 AS step FROM stays
    UNION ALL
    SELECT ended::DATE, -1 FROM stays WHERE ended IS NOT NULL
)
SELECT load_date,
       count(*) FILTER (step = 1) AS inserted,
       count(*) FILTER (step = -1) AS deleted,
       sum(sum(step)) OVER (ORDER BY load_date)::BIGINT AS rows_at_end
FROM moves
GROUP BY load_date
