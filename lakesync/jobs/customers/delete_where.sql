-- The customers without two last names.
SELECT * FROM customers WHERE last_name IS NULL OR last_name NOT IN ('Threlmock', 'Vrandisk')
