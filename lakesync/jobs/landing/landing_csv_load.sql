-- The verdict on each CSV line, and its values if it is sound.
WITH cut AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"][^,]*|),){7}') AS is_whole,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS written
    FROM customer_landing
    WHERE ends_with(file_name, '.csv') AND raw_line <> ''
        AND NOT starts_with(raw_line, 'customer_id,')
),
unquoted AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN written
    ] AS fields
    FROM cut
),
judged AS (
    SELECT line_id,
           CASE WHEN NOT is_whole THEN 'bad_shape'
                WHEN regexp_full_match(fields[1], '[0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
                WHEN fields[7] < '0001' OR fields[7] IS DISTINCT FROM
                    strftime(try_strptime(fields[7], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                    THEN 'bad_time'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok' THEN fields END AS record
    FROM unquoted
)
SELECT line_id, verdict, record[1]::BIGINT AS customer_id, record[2] AS first_name,
       record[3] AS last_name, record[4] AS email, record[5] AS phone_number, record[6] AS address,
       record[7]::TIMESTAMP AS source_time
FROM judged
