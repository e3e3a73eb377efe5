SELECT beneficiary_name, list_pos, commune_code,
       trim(coalesce(commune_name, ''), ${spaces}) AS commune_name,
       b.projects, b.amount
FROM ${beneficiary_by_commune} b JOIN ${commune_summary} s USING (commune_code)
WHERE list_pos <= 20
