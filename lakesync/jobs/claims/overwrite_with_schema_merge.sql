-- The claims in the stage's columns, followed by their own.
SELECT * FROM claims_stage WHERE false
UNION ALL BY NAME
SELECT * FROM claims
