SELECT commune_code, projects, amount, first_year, last_year, scheme_count,
       amount::DOUBLE / population AS amount_per_inhabitant
FROM ${commune_summary} s LEFT JOIN ${commune_population} p USING (commune_code)
