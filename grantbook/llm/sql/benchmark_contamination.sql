WITH texts AS (
    SELECT row_number() OVER (ORDER BY is_item, doc_id, item_id, text) AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark
    )
), patterns AS (
    SELECT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), occurrences AS (
    SELECT row_no, item_id, unnest(range(start, start + width)) AS place
    FROM (
        SELECT row_no, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start
              FROM texts, (SELECT DISTINCT width FROM patterns) WHERE NOT is_item)
    )
    JOIN patterns USING (width, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
