-- Each target row with the table that holds it after the purge.
SELECT if(is_deleted AND updated_time < TIMESTAMP '2024-03-03', 'archive', 'target') AS table_name,
       *
FROM customers_target
