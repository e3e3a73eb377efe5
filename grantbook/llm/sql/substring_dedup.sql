WITH worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_no, doc_id, start, array_to_string(words[start:start + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - 11)) AS start FROM worded)
), removed AS (
    SELECT DISTINCT row_no, unnest(range(start, start + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row_no)
