WITH tidy AS (
    SELECT rural, montagne, touristique, trim(COLUMNS(* EXCLUDE (rural, montagne, touristique)), ${spaces})
    FROM commune_finance
)
SELECT lpad(com_code, 5, '0') AS commune_code,
       reg_name AS region,
       TRY_CAST(regexp_extract(ptot, '^-?[0-9]{1,15}(\.[0-9]+)?\z') AS DOUBLE) AS population,
       tranche_population AS size_band,
       coalesce(rural, '') AS rural,
       coalesce(montagne, '') AS mountain,
       coalesce(touristique, '') AS tourist,
       agregat AS account_label,
       TRY_CAST(regexp_extract(montant, '^-?[0-9]{1,15}(\.[0-9]+)?\z') AS DECIMAL(18, 2)) AS account_value
FROM tidy
WHERE com_code IS NOT NULL AND exer = ${latest_finance_year}
