SELECT CAST(coalesce(year(agreed_on), 2023) AS SMALLINT) AS fiscal_year,
       'ADEME' AS scheme,
       'commune' AS beneficiary_type,
       id_beneficiaire[1:9] AS beneficiary_id,
       id_beneficiaire[3:4] AS beneficiary_department,
       nom_beneficiaire AS beneficiary_name,
       id_beneficiaire[3:7] AS commune_code,
       objet AS title,
       amount,
       'ADEME' AS source_feed
FROM ${positive_awards}
WHERE id_beneficiaire LIKE '21_______%' AND id_beneficiaire[3:4] IN ${departments_in_scope}
