SELECT *
FROM (
    SELECT commune_code,
           (SELECT count(*) FROM ${load_zoning_feed} z WHERE z.commune_code = s.commune_code) AS zoning_rows,
           (SELECT count(*) FROM ${load_income_feed} i WHERE i.commune_code = s.commune_code) AS income_rows,
           commune_code IN (SELECT commune_code FROM ${commune_population}) AS has_population,
           projects, amount
    FROM ${commune_summary} s
)
WHERE NOT (zoning_rows = 1 AND income_rows = 1 AND has_population)
