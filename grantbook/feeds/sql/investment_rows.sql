-- The kept investment rows in the ledger's shape, with the year of their file.
WITH tidy AS (
    SELECT file_year, trim(COLUMNS(* EXCLUDE (file_year)), ${spaces}) FROM investment_grants
)
SELECT file_year,
       TRY_CAST(exercice AS SMALLINT) AS fiscal_year,
       upper(dispositif) AS scheme,
       CASE WHEN regexp_full_match(programme, '[0-9]+') THEN TRY_CAST(programme AS SMALLINT) END AS programme,
       lower(beneficiaire_type) AS beneficiary_type,
       beneficiaire_siren AS beneficiary_id,
       CASE WHEN regexp_full_match(beneficiaire_dep, '[0-9]+') THEN lpad(ltrim(beneficiaire_dep, '0'), 2, '0')
            ELSE beneficiaire_dep END AS beneficiary_department,
       beneficiaire_nom AS beneficiary_name,
       lpad(beneficiaire_code_insee, 5, '0') AS commune_code,
       intitule AS title,
       TRY_CAST(replace(cout_ht, ',', '.') AS DECIMAL(18, 2)) AS project_cost,
       TRY_CAST(replace(subvention, ',', '.') AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(replace(taux, ',', '.') AS DOUBLE) AS rate,
       'DGCL' AS source_feed
FROM tidy
WHERE left(commune_code, 2) IN ${departments_in_scope}
  AND regexp_full_match(exercice, '[0-9]{4}')
  AND list_bool_and([regexp_full_match(coalesce(n, ''), '(-?[0-9]{1,15}(,[0-9]+)?)?')
                     FOR n IN [cout_ht, subvention, taux]])
