WITH names AS (
    SELECT beneficiary_department,
           trim(regexp_replace(lower(strip_accents(beneficiary_name)), '[^a-z0-9]+', ' ', 'g')) AS name,
           count(*) AS projects
    FROM funding_ledger
    WHERE length(name) >= 8
    GROUP BY ALL
)
SELECT beneficiary_department, a.name AS name_a, b.name AS name_b, a.projects AS projects_a, b.projects AS projects_b
FROM names a JOIN names b USING (beneficiary_department)
WHERE a.name < b.name AND levenshtein(a.name, b.name) = 1
