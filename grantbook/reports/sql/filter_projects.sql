SELECT request_no, c.* EXCLUDE (commune_code, list_pos)
FROM ${project_cards} c, (VALUES (1), (2), (3)) requests(request_no)
WHERE commune_code = '13055'
  AND CASE request_no WHEN 1 THEN scheme = 'FONDS VERT' AND fiscal_year = 2024
                      WHEN 2 THEN type_badge = 'epci'
                      ELSE contains(lower(strip_accents(title)), 'ecole') END
