-- Each document without the words in a window of 50 that a lower id holds.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS passage
    FROM words
), judged AS (
    SELECT *, coalesce(position + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY row_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
), remains AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY position) FILTER (NOT removed) AS kept
    FROM covered
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (row_id)
