SELECT commune_code, projects, amount, project_cost, population,
       amount::DOUBLE / population AS amount_per_inhabitant,
       median_income
FROM ${commune_summary} s
LEFT JOIN ${commune_population} p USING (commune_code)
LEFT JOIN ${median_incomes} i USING (commune_code)
