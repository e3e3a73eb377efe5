-- Every commune with a population, funded or not, with its projects and amount.
SELECT commune_code, population, size_band, coalesce(projects, 0) AS projects, coalesce(amount, 0) AS amount
FROM ${commune_population} p LEFT JOIN ${commune_summary} s USING (commune_code)
