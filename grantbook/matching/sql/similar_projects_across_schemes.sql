WITH wordings AS (
    SELECT commune_code, beneficiary_id, project_key, min(scheme) AS first_scheme, max(scheme) AS last_scheme,
           list_distinct([word FOR word IN string_split(project_key, ' ') IF length(word) >= 4]) AS words
    FROM ${keyed_projects}
    GROUP BY commune_code, beneficiary_id, project_key
), occurrences AS (
    SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM wordings WHERE len(words) >= 3
)
SELECT commune_code, beneficiary_id, a.project_key AS key_a, b.project_key AS key_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM occurrences a JOIN occurrences b USING (commune_code, beneficiary_id, word)
WHERE a.project_key < b.project_key
  AND least(a.first_scheme, b.first_scheme) <> greatest(a.last_scheme, b.last_scheme)
GROUP BY commune_code, beneficiary_id, key_a, key_b, a.size, b.size
HAVING similarity >= 0.8
