-- Per file, its lines, and those that it was the first to bring.
WITH lines AS (
    SELECT *, raw_line <> '' AND line_id = min(line_id) OVER (PARTITION BY raw_line) AS is_new
    FROM customer_landing
)
SELECT file_name, min(landed_time) AS landed_time,
       count(*) AS line_count,
       count(*) FILTER (raw_line = '') AS empty_lines,
       count(*) FILTER (is_new) AS new_lines,
       line_count - empty_lines - new_lines AS repeated_lines,
       new_lines = 0 AS nothing_new
FROM lines
GROUP BY file_name
