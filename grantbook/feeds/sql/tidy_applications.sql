-- Every row of both green-fund years, trimmed and with its amount parsed.
WITH both_years AS (
    SELECT 2023 AS year, * RENAME (nom_beneficiaire_principal AS recipient, nom_demarche_ds AS measure)
    FROM green_fund_2023
    UNION ALL BY NAME
    SELECT 2024 AS year, * RENAME (raison_sociale_beneficiaire AS recipient, demarche AS measure)
    FROM green_fund_2024
), tidy AS (
    SELECT year, coalesce(siren, '') = '' AS lacks_short_id, trim(coalesce(COLUMNS(* EXCLUDE (year)), ''), ${spaces})
    FROM both_years
), numbers AS (
    SELECT *, replace(regexp_replace(montant_engage, '[ \x{A0}]', '', 'g'), ',', '.') AS digits FROM tidy
)
SELECT CAST(year AS SMALLINT) AS fiscal_year,
       numero_dossier_ds AS application_no,
       nom_region = 'Provence-Alpes-Côte d''Azur' OR code_departement IN ${departments_in_scope} AS is_in_region,
       code_departement AS published_department,
       code_commune AS published_code,
       left(if(lacks_short_id, siret_beneficiaire, siren), 9) AS beneficiary_id,
       recipient AS beneficiary_name,
       measure AS measure_name,
       nom_du_projet AS project_title,
       CASE WHEN regexp_full_match(digits, '-?[0-9]{1,15}(\.[0-9]+)?')
            THEN TRY_CAST(digits AS DECIMAL(18, 2)) END AS amount
FROM numbers
