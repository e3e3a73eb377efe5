SELECT fiscal_year,
       'FONDS VERT' AS scheme,
       CASE WHEN left(beneficiary_id, 2) = '21' THEN 'commune'
            WHEN left(beneficiary_id, 2) IN ('20', '24', '25', '26') THEN 'epci'
            WHEN left(beneficiary_id, 2) = '22' THEN 'departement'
            WHEN left(beneficiary_id, 2) = '23' THEN 'region'
            ELSE 'autre' END AS beneficiary_type,
       beneficiary_id,
       left(padded, 2) AS beneficiary_department,
       beneficiary_name,
       padded AS commune_code,
       concat_ws(' ', '[' || nullif(measure_name, '') || ']', nullif(project_title, ''),
                 '— ' || nullif(beneficiary_name, '')) AS title,
       amount,
       'FONDS_VERT' AS source_feed
FROM ${kept_applications}
