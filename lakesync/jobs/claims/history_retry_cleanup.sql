-- One row per deletion, however often it was recorded.
SELECT claim_id, row_inserted_time,
       min(row_updated_time) AS row_updated_time,
       count(*) - 1 AS dropped_rows,
       row_number() OVER (PARTITION BY claim_id ORDER BY row_inserted_time)::INT AS deletion_no,
       claim_id IN (SELECT claim_id FROM claims_stage) AS back_in_stage
FROM claims_stage_deleted_rows
GROUP BY claim_id, row_inserted_time
