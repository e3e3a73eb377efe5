WITH communes AS (
    SELECT beneficiary_name,
           list(struct_pack(commune_code, commune_name, projects, amount) ORDER BY list_pos) AS top_communes
    FROM ${beneficiary_top_communes} GROUP BY ALL
), parts AS (
    SELECT beneficiary_name, list(struct_pack(scheme, projects, amount) ORDER BY list_pos) AS schemes
    FROM ${beneficiary_by_scheme} GROUP BY ALL
), recent AS (
    SELECT beneficiary_name,
           list(struct_pack(fiscal_year, scheme, title, amount, commune_code) ORDER BY list_pos) AS recent_projects
    FROM ${beneficiary_recent_projects} GROUP BY ALL
)
SELECT *
FROM ${beneficiary_totals} t
JOIN communes USING (beneficiary_name)
JOIN parts USING (beneficiary_name)
JOIN recent USING (beneficiary_name)
