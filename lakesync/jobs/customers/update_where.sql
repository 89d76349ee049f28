-- The customers with one last name replaced.
SELECT * REPLACE (if(last_name = 'Quorvane', 'Ombrelisk', last_name) AS last_name) FROM customers
