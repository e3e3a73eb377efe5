WITH requests(request_no, wanted, wanted_department) AS (
    VALUES (1, 'cc du pays', NULL), (2, 'energies', '13'), (3, 'departement', NULL)
), reach AS (
    SELECT beneficiary_name,
           count(DISTINCT commune_code) AS communes,
           list(DISTINCT scheme ORDER BY scheme) AS schemes,
           list(DISTINCT commune_code[1:2]) AS departments
    FROM ${named_entries} GROUP BY ALL
)
SELECT request_no, beneficiary_name, rank_no, beneficiary_type, projects, amount, communes, schemes
FROM ${beneficiary_totals} t JOIN reach USING (beneficiary_name), requests
WHERE contains(lower(strip_accents(beneficiary_name)), wanted)
  AND (wanted_department IS NULL OR list_contains(departments, wanted_department))
