-- The target with each id's newest valid JSON record, where that is newer than its row.
WITH objects AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS line
    FROM customer_landing
    WHERE ends_with(file_name, '.json')
),
records AS (
    SELECT line_id, try_cast(line ->> 'customer_id' AS BIGINT) AS customer_id,
           line ->> 'first_name' AS first_name,
           line ->> 'last_name' AS last_name,
           line ->> 'email' AS email,
           line ->> 'phone_number' AS phone_number,
           line ->> 'address' AS address,
           try_strptime(line ->> 'source_time', '%Y-%m-%d %H:%M:%S') AS source_time
    FROM objects
    WHERE json_type(line, 'customer_id') IN ('BIGINT', 'UBIGINT') AND customer_id IS NOT NULL
        AND strftime(source_time, '%Y-%m-%d %H:%M:%S') = (line ->> 'source_time')
        AND year(source_time) > 0
        AND coalesce(json_type(line, 'first_name'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(line, 'last_name'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(line, 'email'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(line, 'phone_number'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(line, 'address'), 'NULL') IN ('NULL', 'VARCHAR')
),
source AS (
    SELECT * EXCLUDE (line_id) FROM records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_time DESC, line_id DESC) = 1
),
written AS (
    SELECT *, TIMESTAMP '2024-06-01' AS inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
           'inserted' AS operation, false AS is_deleted
    FROM source ANTI JOIN customers_target USING (customer_id)
    UNION ALL
    SELECT s.*, t.inserted_time, TIMESTAMP '2024-06-01' AS updated_time,
           'updated' AS operation, false AS is_deleted
    FROM source s JOIN customers_target t USING (customer_id)
    WHERE t.source_time IS NULL OR t.source_time < s.source_time
),
synced AS (
    SELECT * FROM customers_target ANTI JOIN written USING (customer_id)
    UNION ALL
    SELECT * FROM written
)
SELECT * FROM synced
