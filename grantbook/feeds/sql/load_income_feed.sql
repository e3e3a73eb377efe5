SELECT commune_code,
       revenu_median AS median_income,
       nb_menages AS households,
       gini,
       pct_retraites AS pension_share,
       pct_prestations AS benefit_share,
       pct_activite AS activity_share
FROM (
    SELECT lpad(trim(code_geo, ${spaces}), 5, '0') AS commune_code,
           TRY_CAST(regexp_extract(trim(COLUMNS(* EXCLUDE (code_geo)), ${spaces}),
                                   '^-?[0-9]{1,15}(\.[0-9]+)?\z') AS DOUBLE)
    FROM commune_income
    WHERE code_geo IS NOT NULL
)
