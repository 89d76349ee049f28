-- Names and e-mail address of each claimant. DuckDB needs help to put a dotted I in lower case.
WITH names AS (
    SELECT DISTINCT claim_id,
           string_split(claimant_name, ' ')[1] AS first_name,
           string_split(claimant_name, ' ')[2] AS last_name
    FROM claims
)
SELECT *,
       lower(replace(
           concat_ws('.', first_name, last_name) || '@' || concat_ws('.', last_name, 'com'),
           'İ', 'i' || chr(775)
       )) AS email
FROM names
